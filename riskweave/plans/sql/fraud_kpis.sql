-- uses: score_transactions
SELECT count(*) AS total_transactions, count(*) FILTER (fraud_flag = 1) AS flagged_transactions,
       count(*) FILTER (fraud_category = 'critical') AS critical_transactions,
       round_even(flagged_transactions * 10000 / greatest(total_transactions, 1), 0) / 1e4 AS fraud_rate,
       coalesce(avg(amount) FILTER (fraud_flag = 1), 0) AS avg_flagged_amount
FROM score_transactions
