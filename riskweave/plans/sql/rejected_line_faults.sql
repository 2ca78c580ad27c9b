-- uses: borrower_lines, transaction_lines, price_lines
SELECT landed_lines.*, fault
FROM landed_lines
JOIN (
    SELECT line_id, fault FROM borrower_lines
    UNION ALL
    SELECT line_id, fault FROM transaction_lines
    UNION ALL
    SELECT line_id, fault FROM price_lines
) USING (line_id)
WHERE fault IS NOT NULL
