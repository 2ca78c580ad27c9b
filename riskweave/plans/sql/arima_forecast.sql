-- uses: forecast_histories
-- Changes are in hundredths. The peak of the likelihood is found by bisection on the sign of its slope.
WITH RECURSIVE series AS (
    SELECT economy, macro_variable, list(round(obs_value * 100) ORDER BY seq_no) AS y
    FROM forecast_histories
    GROUP BY ALL
), changes AS (
    SELECT *, len(y) - 1 AS n, [y[t + 1] - y[t] FOR t IN range(1, len(y))] AS d FROM series
), search (economy, macro_variable, halvings, p) AS (
    SELECT economy, macro_variable, 1, 0::DOUBLE
    FROM changes
    WHERE d[2:] <> d[:-2] AND d[2:] <> [0 - change FOR change IN d[:-2]]
    UNION ALL
    SELECT economy, macro_variable, halvings + 1, p + pow(0.5, halvings) * sign(
        n * (p * d[1] * d[1] + list_sum([d[t] * (d[t + 1] - p * d[t]) FOR t IN range(1, n)]))
          / ((1 - p * p) * d[1] * d[1] + list_sum([pow(d[t + 1] - p * d[t], 2) FOR t IN range(1, n)]))
        - p / (1 - p * p))
    FROM search JOIN changes USING (economy, macro_variable)
    WHERE halvings < 52
), steps AS (
    SELECT *, unnest(range(1, 7)) AS step
    FROM changes LEFT JOIN (SELECT * FROM search WHERE halvings = 52) USING (economy, macro_variable)
)
SELECT economy, macro_variable, step::INTEGER AS step, if(p IS NULL, 'linear', 'arima') AS method,
       round_even(p * 1e4, 0) / 1e4 AS phi,
       round_even(round(y[-1] + coalesce(d[n] * p * (1 - pow(p, step)) / (1 - p),
                                         0.05 * step * (d[n] + d[n - 1])), 7), 0) / 100 AS forecast
FROM steps
