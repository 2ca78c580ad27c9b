-- uses: risk_run
SELECT client_id, pd, decision, flagged_transactions,
       row_number() OVER (ORDER BY pd DESC, client_id) <= 5 AS has_factors
FROM risk_run
