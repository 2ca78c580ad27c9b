-- uses: line_fields
SELECT bigints[1] AS transaction_id, bigints[2] AS client_id, bigints[3] AS amount, texts[4] AS merchant_category,
       ints[5] AS hour_of_day, ints[6] AS is_foreign, ints[7] AS is_weekend, texts[8] AS channel, ints[9] AS fraud,
       line_id, file_name, landed_at,
       CASE WHEN len(texts) IS DISTINCT FROM 9 THEN 'bad_shape'
            WHEN transaction_id IS NULL OR list_count(texts) <> list_count([merchant_category, channel])
                + list_count([transaction_id, client_id, amount, hour_of_day, is_foreign, is_weekend, fraud])
                THEN 'bad_value' END AS fault
FROM line_fields
WHERE feed = 'transactions' AND line_no <> 1
