-- uses: usable_closes
WITH yearly AS (
    SELECT symbol, price_date, first_value(price_date) OVER lookback AS base_date,
           close_price / first_value(close_price) OVER lookback - 1 AS period_return,
           round(if(symbol = 'usdclp', period_return, -period_return), 9) AS harm
    FROM usable_closes
    WINDOW lookback AS (PARTITION BY symbol ORDER BY price_date RANGE INTERVAL 365 DAYS PRECEDING)
)
SELECT * EXCLUDE (harm),
       CASE WHEN harm >= if(symbol = 'copper', 0.25, 0.20) THEN 'EXTREMO'
            WHEN harm >= if(symbol = 'copper', 0.15, 0.10) THEN 'ALTO'
            ELSE 'NORMAL' END AS alert
FROM yearly
