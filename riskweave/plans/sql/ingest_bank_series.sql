SELECT economy, series, obs_date, obs_value
FROM bank_series UNPIVOT (obs_value FOR series IN (tpm, ipc_yoy, uf, usdclp, unemployment))
WHERE obs_date BETWEEN DATE '2024-05-26' AND DATE '2025-06-30' AND isfinite(obs_value)
QUALIFY row_number() OVER (PARTITION BY economy, series, obs_date ORDER BY fetched_at DESC, obs_value DESC) = 1
