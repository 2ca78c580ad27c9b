-- uses: borrower_lines, transaction_lines
WITH verdicts AS (
    SELECT line_id, fault, client_id AS record_id FROM borrower_lines
    UNION ALL
    SELECT line_id, fault, transaction_id FROM transaction_lines
)
SELECT file_name, feed,
       count(*) FILTER (line_no <> 1) AS data_lines,
       count(*) FILTER (line_no <> 1 AND fault IS NULL) AS valid_lines,
       count(*) FILTER (fault = 'bad_shape') AS bad_shape,
       count(*) FILTER (fault = 'bad_value') AS bad_value,
       count(DISTINCT record_id) FILTER (fault IS NULL) AS distinct_ids
FROM landed_lines LEFT JOIN verdicts USING (line_id)
WHERE feed IN ('borrowers', 'transactions')
GROUP BY ALL
