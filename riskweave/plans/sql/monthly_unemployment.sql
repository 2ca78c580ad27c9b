-- uses: ingest_bank_series
WITH observed AS (
    SELECT economy, date_trunc('month', obs_date)::DATE AS month_start, arg_max(obs_value, obs_date) AS rate
    FROM ingest_bank_series
    WHERE series = 'unemployment'
    GROUP BY ALL
), grid AS (
    SELECT economy, count(*) AS observed_months,
           unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE AS month_start
    FROM observed
    GROUP BY economy
), placed AS (
    SELECT grid.*, earlier.rate, later.rate - earlier.rate AS rise,
           date_diff('month', earlier.month_start, grid.month_start) AS months_in,
           date_diff('month', earlier.month_start, later.month_start) AS months_apart
    FROM grid
    ASOF JOIN observed AS earlier ON earlier.economy = grid.economy AND earlier.month_start <= grid.month_start
    ASOF JOIN observed AS later ON later.economy = grid.economy AND later.month_start >= grid.month_start
)
SELECT economy, month_start,
       round_even(round((rate + rise * months_in / greatest(months_apart, 1)) * 100, 7), 0) / 100 AS unemployment,
       months_in > 0 AS interpolated
FROM placed
WHERE observed_months >= 4 OR months_in = 0
