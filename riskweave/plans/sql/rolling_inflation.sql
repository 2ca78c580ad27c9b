-- uses: ingest_indicator_payloads
SELECT economy, obs_date,
       sum(round_even(round(obs_value * 100, 7), 0)) OVER trailing_year / 100 AS inflation,
       (count(*) OVER trailing_year)::INTEGER AS terms,
       row_number() OVER newest_first = 1 AS is_current
FROM ingest_indicator_payloads
WHERE series = 'ipc_monthly'
WINDOW trailing_year AS (PARTITION BY economy ORDER BY obs_date ROWS 11 PRECEDING),
       newest_first AS (PARTITION BY economy ORDER BY obs_date DESC)
QUALIFY row_number() OVER newest_first <= 12
