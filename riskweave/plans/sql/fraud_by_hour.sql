-- uses: score_transactions
SELECT hour_of_day, count(*) AS total_transactions, count(*) FILTER (fraud_flag = 1) AS flagged_transactions,
       flagged_transactions / total_transactions AS flag_rate
FROM score_transactions JOIN unique_transactions USING (transaction_id)
WHERE hour_of_day IS NOT NULL
GROUP BY hour_of_day
