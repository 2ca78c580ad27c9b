-- uses: unique_transactions, ingest_bank_series
WITH rates AS (
    SELECT series, obs_date, round_even(round(obs_value * 100, 7), 0) / 100 AS rate
    FROM ingest_bank_series
    WHERE economy = 'home'
)
SELECT transaction_id, units.rate AS uf, dollars.rate AS usdclp,
       amount / nullif(units.rate, 0) AS amount_uf, amount / nullif(dollars.rate, 0) AS amount_usd
FROM unique_transactions
ASOF LEFT JOIN (SELECT * FROM rates WHERE series = 'uf') AS units ON occurred_at::DATE >= units.obs_date
ASOF LEFT JOIN (SELECT * FROM rates WHERE series = 'usdclp') AS dollars ON occurred_at::DATE >= dollars.obs_date
