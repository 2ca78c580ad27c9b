-- uses: usable_closes
SELECT symbol, price_date, lag(price_date) OVER by_date AS previous_date, close_price,
       close_price / lag(close_price) OVER by_date - 1 AS daily_return
FROM usable_closes
WINDOW by_date AS (PARTITION BY symbol ORDER BY price_date)
QUALIFY previous_date IS NOT NULL
