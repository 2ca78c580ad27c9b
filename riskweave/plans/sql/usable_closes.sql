SELECT symbol, price_date, close_price
FROM market_prices
WHERE price_date IS NOT NULL AND isfinite(close_price) AND close_price > 0
QUALIFY row_number() OVER (PARTITION BY symbol, price_date ORDER BY fetched_at DESC, close_price DESC) = 1
