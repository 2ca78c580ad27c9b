-- uses: ingest_indicator_payloads
SELECT * FROM ingest_indicator_payloads
PIVOT (max(obs_value) FOR series IN ('uf', 'ipc_monthly', 'tpm', 'usdclp') GROUP BY economy, obs_date)
