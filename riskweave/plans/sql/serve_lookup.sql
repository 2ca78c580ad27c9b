-- uses: risk_run, score_transactions
SELECT client_id, transaction_id, pd, risk_level, decision, credit_score, missed_payments,
       amount, fraud_score, fraud_category
FROM risk_run JOIN borrowers USING (client_id) LEFT JOIN score_transactions USING (client_id)
WHERE client_id IN (SELECT client_id FROM report_requests)
