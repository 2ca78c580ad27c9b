-- uses: updated_figures AS market_monitor, market_risk_level
SELECT *, (SELECT market_risk FROM market_risk_level) AS market_risk FROM market_monitor
