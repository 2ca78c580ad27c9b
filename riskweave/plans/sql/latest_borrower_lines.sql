-- uses: borrower_lines
SELECT * EXCLUDE (file_name, landed_at, fault)
FROM borrower_lines
WHERE fault IS NULL
QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY landed_at DESC, line_id DESC) = 1
