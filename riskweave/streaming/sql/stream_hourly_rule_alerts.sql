-- uses: fraud_rule_scores
SELECT date_trunc('hour', occurred_at) AS hour_start, channel, count(*) AS total_transactions,
       count(*) FILTER (rule_score > 0) AS alerts,
       coalesce(sum(amount) FILTER (rule_score > 0), 0)::BIGINT AS alert_amount
FROM unique_transactions JOIN fraud_rule_scores USING (transaction_id)
WHERE occurred_at IS NOT NULL
GROUP BY ALL
