-- uses: usable_closes
SELECT symbol, price_date, close_price,
       max(close_price) OVER (PARTITION BY symbol ORDER BY price_date) AS peak_price,
       (close_price - peak_price) / peak_price AS drawdown
FROM usable_closes
