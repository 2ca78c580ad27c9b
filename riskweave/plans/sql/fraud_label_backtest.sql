-- uses: score_transactions
WITH ranked AS (
    SELECT channel, fraud, fraud_flag,
           rank() OVER (PARTITION BY channel ORDER BY fraud_score)
               + (count(*) OVER (PARTITION BY channel, fraud_score) - 1) / 2 AS mid_rank
    FROM score_transactions JOIN unique_transactions USING (transaction_id)
    WHERE fraud IN (0, 1)
)
SELECT channel, count(*) AS labelled, count(*) FILTER (fraud = 1) AS frauds,
       count(*) FILTER (fraud_flag = 1) AS flagged, count(*) FILTER (fraud = 1 AND fraud_flag = 1) AS caught,
       caught / nullif(flagged, 0) AS precision_rate, caught / nullif(frauds, 0) AS recall_rate,
       (sum(mid_rank * fraud) - frauds * (frauds + 1) / 2) / nullif(frauds * (labelled - frauds), 0) AS auc_roc
FROM ranked
GROUP BY channel
