-- uses: usable_closes, ingest_price_files
WITH delivered AS (
    SELECT symbol, price_date, close_price FROM ingest_price_files WHERE isfinite(close_price) AND close_price > 0
), both_states AS (
    SELECT DATE '2025-06-30' AS as_of, * FROM usable_closes
    UNION ALL
    SELECT DATE '2025-07-24', * FROM usable_closes ANTI JOIN delivered USING (symbol, price_date)
    UNION ALL
    SELECT DATE '2025-07-24', * FROM delivered
)
SELECT * FROM both_states WHERE price_date BETWEEN as_of - 365 AND as_of
