-- uses: fraud_rule_scores
SELECT client_id, client_id IN (SELECT client_id FROM borrowers) AS is_borrower, count(*) AS total_transactions,
       count(*) FILTER (rule_score > 0) AS alerts, max(rule_score) AS highest_rule_score,
       max(occurred_at) FILTER (rule_score > 0) AS last_alert_at
FROM unique_transactions JOIN fraud_rule_scores USING (transaction_id)
WHERE client_id IS NOT NULL
GROUP BY client_id
