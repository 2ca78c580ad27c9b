-- uses: risk_run, reported_factors
SELECT (row_number() OVER (ORDER BY pd DESC, client_id))::INTEGER AS place, client_id, pd, risk_level, decision,
       flagged_transactions, portfolio_fraud_rate, raising_factors, lowering_factors
FROM score_borrowers JOIN borrower_fraud_alerts USING (client_id) JOIN reported_factors USING (client_id)
QUALIFY place <= 5
