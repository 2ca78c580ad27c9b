-- uses: market_monitor
SELECT count(*)::INTEGER AS symbols,
       coalesce(sum(
           CASE alert WHEN 'EXTREMO' THEN 3 WHEN 'ALTO' THEN 2 ELSE 0 END
           + if(volatility > 0.30, 1, 0)
           + if(symbol IN ('ipsa', 'copper') AND trend = 'down' OR symbol = 'usdclp' AND trend = 'up', 1, 0)
       ), 0)::INTEGER AS points,
       CASE WHEN points >= 8 THEN 'extreme' WHEN points >= 5 THEN 'high' WHEN points >= 2 THEN 'medium'
            ELSE 'low' END AS market_risk
FROM market_monitor
WHERE symbol IN ('ipsa', 'sp500', 'usdclp', 'copper')
