-- uses: transaction_lines
SELECT * EXCLUDE (file_name, landed_at, fault)
FROM transaction_lines
WHERE fault IS NULL
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY landed_at DESC, line_id DESC) = 1
