WITH documents AS (
    SELECT *, if(json_valid(payload), payload, '{}')::JSON AS document
    FROM indicator_payloads
    WHERE indicator_code IN ('uf', 'ipc', 'tpm', 'dolar')
), entries AS (
    SELECT economy, indicator_code, fetched_at, unnest(json_extract(document, '$.serie[*]')) AS entry
    FROM documents
    WHERE json_type(document, '$.serie') = 'ARRAY'
), readings AS (
    SELECT economy, fetched_at,
           CASE indicator_code WHEN 'ipc' THEN 'ipc_monthly' WHEN 'dolar' THEN 'usdclp'
                ELSE indicator_code END AS series,
           make_timestamp(epoch_us(try_cast(entry ->> 'fecha' AS TIMESTAMPTZ)))::DATE AS obs_date,
           try_cast(entry ->> 'valor' AS DOUBLE) AS obs_value
    FROM entries
    WHERE json_type(entry, '$.valor') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
      AND regexp_full_match(entry ->> 'fecha', '\d{4}-\d\d-\d\dT[\d:.]+(Z|[+-][\d:]+)')
)
SELECT economy, series, obs_date, obs_value
FROM readings
WHERE obs_date <= DATE '2025-06-30' AND isfinite(obs_value)
QUALIFY row_number() OVER (PARTITION BY economy, series, obs_date ORDER BY fetched_at DESC, obs_value DESC) = 1
