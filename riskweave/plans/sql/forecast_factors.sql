-- uses: macro_context, market_risk_level
SELECT scenario, coalesce(unemployment_forecast, 8.5) AS unemployment, coalesce(rate_forecast, 5) AS rate,
       CASE macro_stress WHEN 'high' THEN 1 WHEN 'medium' THEN 0.5 ELSE 0 END::DOUBLE AS stress,
       CASE (SELECT market_risk FROM market_risk_level) WHEN 'low' THEN 0 WHEN 'medium' THEN 0.33 WHEN 'high' THEN 0.66
            ELSE 1 END::DOUBLE AS market,
       greatest(0, (SELECT period_return FROM market_monitor WHERE symbol = 'usdclp')) AS dollar_rise,
       greatest(0, (SELECT -period_return FROM market_monitor WHERE symbol = 'copper')) AS copper_fall
FROM scenarios LEFT JOIN (SELECT * FROM macro_context WHERE economy = 'home') USING (scenario)
