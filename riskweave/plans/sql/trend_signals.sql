-- uses: daily_returns
WITH means AS (
    SELECT symbol, price_date,
           count(daily_return) OVER by_date AS known_returns,
           avg(daily_return) OVER (by_date ROWS 19 PRECEDING) AS short_mean,
           avg(daily_return) OVER (by_date ROWS 59 PRECEDING) AS long_mean
    FROM usable_closes LEFT JOIN daily_returns USING (symbol, price_date)
    WINDOW by_date AS (PARTITION BY symbol ORDER BY price_date)
), trends AS (
    SELECT symbol, price_date,
           CASE WHEN known_returns < 60 THEN 'neutral'
                WHEN short_mean > 1.001 * long_mean THEN 'up'
                WHEN short_mean < 0.999 * long_mean THEN 'down'
                ELSE 'neutral' END AS trend
    FROM means
)
SELECT *, coalesce(trend <> lag(trend) OVER (PARTITION BY symbol ORDER BY price_date), false) AS turned
FROM trends
