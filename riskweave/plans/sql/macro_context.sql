-- uses: macro_forecast, latest_macro_values
WITH ends AS (
    SELECT economy, scenario,
           max(forecast) FILTER (macro_variable = 'unemployment') AS unemployment_forecast,
           max(forecast) FILTER (macro_variable = 'rate') AS rate_forecast,
           max(forecast) FILTER (macro_variable = 'inflation') AS inflation_forecast,
           max(direction) FILTER (macro_variable = 'rate') AS rate_direction
    FROM macro_forecast
    WHERE step = 6
    GROUP BY ALL
), quotes AS (
    SELECT * FROM latest_macro_values
    PIVOT (max(latest_value) FOR series IN ('uf', 'usdclp', 'tpm') GROUP BY economy, provider)
)
SELECT ends.*,
       (unemployment_forecast > 10)::INTEGER + (unemployment_forecast > 8.5)::INTEGER
           + (rate_forecast > 9)::INTEGER + (rate_forecast > 6)::INTEGER
           + (inflation_forecast > 8)::INTEGER AS stress_points,
       CASE WHEN stress_points >= 3 THEN 'high' WHEN stress_points >= 1 THEN 'medium' ELSE 'low' END AS macro_stress,
       coalesce(provider, 'baseline') AS provider, uf, usdclp, tpm
FROM ends LEFT JOIN quotes USING (economy)
