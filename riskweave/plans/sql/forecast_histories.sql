-- uses: provider_observations, monthly_unemployment, rolling_inflation
WITH candidates (economy, macro_variable, origin, obs_date, obs_value, wanted) AS (
    SELECT economy, 'unemployment', 'bank', month_start, unemployment, 24 FROM monthly_unemployment
    UNION ALL
    SELECT economy, 'rate', provider, obs_date, obs_value, 24 FROM provider_observations WHERE series = 'tpm'
    UNION ALL
    SELECT economy, 'inflation', provider, obs_date, obs_value, 12 FROM provider_observations WHERE series = 'ipc_yoy'
    UNION ALL
    SELECT economy, 'inflation', 'public', obs_date, inflation, 12
    FROM rolling_inflation ANTI JOIN ingest_bank_series USING (economy)
), own AS (
    SELECT * FROM candidates
    WINDOW history AS (PARTITION BY economy, macro_variable)
    QUALIFY row_number() OVER (history ORDER BY obs_date DESC) <= wanted AND count(*) OVER history >= 6
), fallbacks AS (
    SELECT economy, unnest((SELECT list(baseline_history) FROM baseline_history), recursive := true)
    FROM (SELECT economy FROM bank_series UNION SELECT economy FROM indicator_payloads)
)
SELECT economy, macro_variable,
       (row_number() OVER (PARTITION BY economy, macro_variable ORDER BY obs_date))::INTEGER AS seq_no,
       round_even(round(obs_value * 100, 7), 0) / 100 AS obs_value, origin
FROM own
UNION ALL
SELECT economy, macro_variable, seq_no::INTEGER, obs_value, 'baseline'
FROM fallbacks ANTI JOIN own USING (economy, macro_variable)
