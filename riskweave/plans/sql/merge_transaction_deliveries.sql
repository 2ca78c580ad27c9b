-- uses: ingest_transaction_files
SELECT DISTINCT * FROM card_transactions ANTI JOIN ingest_transaction_files USING (transaction_id)
UNION ALL BY NAME
SELECT * EXCLUDE (line_id) FROM ingest_transaction_files
