-- uses: arima_forecast
WITH paired AS (
    SELECT *, unnest((SELECT list(scenarios) FROM scenarios), recursive := true) FROM arima_forecast
), shifted AS (
    SELECT economy, scenario, macro_variable, step,
           CASE macro_variable WHEN 'unemployment' THEN unemployment_delta WHEN 'rate' THEN rate_delta
                ELSE 0 END AS delta,
           round_even(round((forecast + delta * step / 6) * 100, 7), 0) AS hundredths
    FROM paired
), ends AS (
    SELECT economy, macro_variable, round(arg_max(obs_value, seq_no) * 100) AS last_hundredths
    FROM forecast_histories
    GROUP BY ALL
)
SELECT economy, scenario, macro_variable, step, hundredths / 100 AS forecast, last_hundredths / 100 AS last_observed,
       CASE WHEN 100 * arg_max(hundredths, step) OVER whole_path > 105 * last_hundredths THEN 'rising'
            WHEN 100 * arg_max(hundredths, step) OVER whole_path < 95 * last_hundredths THEN 'falling'
            ELSE 'stable' END AS direction
FROM shifted JOIN ends USING (economy, macro_variable)
WINDOW whole_path AS (PARTITION BY economy, scenario, macro_variable)
