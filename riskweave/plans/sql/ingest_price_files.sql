-- uses: price_lines
SELECT CASE ticker WHEN 'IPSA.SN' THEN 'ipsa' WHEN 'GSPC' THEN 'sp500' WHEN 'USDCLP_X' THEN 'usdclp'
                   WHEN 'HG_F' THEN 'copper' ELSE ticker END AS symbol,
       price_date, close_price, volume
FROM price_lines
WHERE fault IS NULL
QUALIFY row_number() OVER (PARTITION BY symbol, price_date ORDER BY landed_at DESC, line_id DESC) = 1
