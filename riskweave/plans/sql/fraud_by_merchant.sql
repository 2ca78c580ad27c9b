-- uses: score_transactions
SELECT merchant_category, count(*) AS total_transactions, count(*) FILTER (fraud_flag = 1) AS flagged_transactions,
       flagged_transactions / total_transactions AS flag_rate,
       (row_number() OVER (ORDER BY flag_rate DESC, merchant_category NULLS LAST))::INTEGER AS place
FROM score_transactions JOIN unique_transactions USING (transaction_id)
GROUP BY merchant_category
