-- uses: line_fields
WITH layouts AS (
    SELECT file_name, len(texts) AS width, list_position(texts, 'Date') AS date_at,
           list_position(texts, 'Close') AS close_at, list_position(texts, 'Volume') AS volume_at
    FROM line_fields
    WHERE line_no = 1
      AND list_sort([t FOR t IN texts IF t IN ('Date', 'Close', 'Volume')]) = ['Close', 'Date', 'Volume']
)
SELECT line_id, landed_at, regexp_replace(regexp_extract(file_name, '[^/]*$'), '\.csv$', '') AS ticker,
       dates[date_at] AS price_date, doubles[close_at] AS close_price, bigints[volume_at] AS volume,
       CASE WHEN NOT coalesce(len(texts) = width, false) THEN 'bad_shape'
            WHEN price_date IS NULL OR close_price IS NULL OR (volume IS NULL) <> (texts[volume_at] IS NULL)
                THEN 'bad_value' END AS fault
FROM line_fields LEFT JOIN layouts USING (file_name)
WHERE feed = 'prices' AND (line_no <> 1 OR width IS NULL)
