-- uses: provider_observations
SELECT economy, series, provider, max(obs_date) AS obs_date,
       round_even(round(arg_max(obs_value, obs_date) * 100, 7), 0) / 100 AS latest_value,
       count(*) AS observations
FROM provider_observations
GROUP BY economy, series, provider
