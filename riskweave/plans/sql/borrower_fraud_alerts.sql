-- uses: score_transactions
SELECT client_id, count(transaction_id) AS total_transactions,
       count(*) FILTER (fraud_flag = 1) AS flagged_transactions,
       (SELECT coalesce(avg(fraud_flag), 0) FROM score_transactions) AS portfolio_fraud_rate
FROM borrowers LEFT JOIN score_transactions USING (client_id)
GROUP BY client_id
