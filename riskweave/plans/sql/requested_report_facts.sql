-- uses: risk_run, reported_factors
SELECT request_id, client_id, pd, risk_level, decision, credit_score, flagged_transactions,
       raising_factors, lowering_factors
FROM report_requests JOIN risk_run USING (client_id) JOIN reported_factors USING (client_id)
