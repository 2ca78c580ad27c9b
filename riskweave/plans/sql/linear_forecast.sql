-- uses: ingest_bank_series
WITH histories AS (
    SELECT economy, series, list(round_even(round(obs_value * 100, 7), 0) ORDER BY obs_date) AS hundredths,
           unnest(range(1, 7)) AS step
    FROM ingest_bank_series
    GROUP BY economy, series
)
SELECT economy, series, step::INTEGER AS step, hundredths[-1] / 100 AS last_observed,
       round_even(round(hundredths[-1] + 0.1 * step * coalesce((hundredths[-1] - hundredths[-3]) / 2, 0), 7), 0) / 100
           AS forecast
FROM histories
