SELECT symbol, price_date, close_price, volume, fetched_at,
       CASE WHEN min(fetched_at) OVER same_day >= TIMESTAMP '2025-06-01' THEN 'inserted'
            WHEN max(fetched_at) OVER same_day >= TIMESTAMP '2025-06-01' THEN 'updated'
            ELSE 'kept' END AS merge_action
FROM market_prices
WHERE price_date IS NOT NULL AND isfinite(close_price) AND close_price > 0
WINDOW same_day AS (PARTITION BY symbol, price_date)
QUALIFY row_number() OVER (same_day ORDER BY fetched_at DESC, close_price DESC, volume DESC NULLS LAST) = 1
