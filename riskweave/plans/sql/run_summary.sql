-- uses: risk_run, fraud_kpis
WITH book AS (
    SELECT 'normal' AS scenario, count(*) AS total_clients,
           round_even(round(avg(is_default) FILTER (is_default IN (0, 1)) * 1e4, 7), 0) / 1e4 AS default_rate,
           count(*) FILTER (risk_level = 'low') AS low_clients,
           count(*) FILTER (risk_level = 'medium') AS medium_clients,
           count(*) FILTER (risk_level = 'high') AS high_clients,
           round_even(round(avg(pd) * 1e4, 7), 0) / 1e4 AS avg_pd,
           round_even(round(avg(credit_score) * 10, 7), 0) / 10 AS avg_credit_score
    FROM risk_run JOIN borrowers USING (client_id)
)
SELECT scenario, scenario_label, book.* EXCLUDE (scenario), (SELECT market_risk FROM market_risk_level) AS market_risk,
       macro_stress, unemployment_forecast, rate_forecast, (SELECT fraud_rate FROM fraud_kpis) AS fraud_rate,
       (SELECT critical_transactions FROM fraud_kpis) AS critical_transactions
FROM book JOIN scenarios USING (scenario)
LEFT JOIN (SELECT * FROM macro_context WHERE economy = 'home') USING (scenario)
