-- uses: borrower_lines
SELECT * EXCLUDE (file_name, landed_at, fault) FROM borrower_lines WHERE fault IS NULL
