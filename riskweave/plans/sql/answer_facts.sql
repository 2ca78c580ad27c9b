-- uses: risk_run, run_summary, score_transactions
WITH profiles AS (
    SELECT client_id, pd, risk_level, decision, credit_score, flagged_transactions,
           if(isfinite(debt_ratio), debt_ratio, NULL) AS debt_ratio, missed_payments,
           (SELECT coalesce(avg(fraud_flag), 0) FROM score_transactions) AS portfolio_fraud_rate,
           scenario_label, market_risk, macro_stress
    FROM risk_run JOIN borrowers USING (client_id), run_summary
)
SELECT request_id, client_id, pd IS NOT NULL AS found, profiles.* EXCLUDE (client_id)
FROM report_requests LEFT JOIN profiles USING (client_id)
