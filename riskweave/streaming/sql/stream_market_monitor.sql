-- uses: market_monitor
SELECT * FROM market_monitor
