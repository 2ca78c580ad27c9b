-- uses: isolation_scores, fraud_rule_scores
SELECT transaction_id, client_id, amount, round_even(blend * 1e4, 0) / 1e4 AS fraud_score,
       (blend > 0.55)::INTEGER AS fraud_flag,
       CASE WHEN fraud_score <= 0.30 THEN 'normal' WHEN fraud_score <= 0.55 THEN 'suspicious'
            WHEN fraud_score <= 0.75 THEN 'high_risk' ELSE 'critical' END AS fraud_category
FROM (
    SELECT *, least(greatest(0.65 * anomaly_score + 0.35 * rule_score, 0), 1) AS blend
    FROM unique_transactions JOIN isolation_scores USING (transaction_id) JOIN fraud_rule_scores USING (transaction_id)
)
