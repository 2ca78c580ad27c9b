-- uses: loan_book, latest_borrower_lines
SELECT *, 'kept' AS merge_action FROM loan_book ANTI JOIN latest_borrower_lines USING (client_id)
UNION ALL
SELECT * EXCLUDE (line_id), if(client_id IN (SELECT client_id FROM loan_book), 'updated', 'inserted')
FROM latest_borrower_lines
