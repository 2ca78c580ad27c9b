-- uses: ingest_bank_series, ingest_indicator_payloads
SELECT *, 'bank' AS provider FROM ingest_bank_series
UNION ALL
SELECT *, 'public' FROM ingest_indicator_payloads ANTI JOIN ingest_bank_series USING (economy)
