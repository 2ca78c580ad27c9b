-- uses: unique_transactions
SELECT transaction_id, ln(1 + greatest(amount, 0)::DOUBLE) AS amount_log,
       coalesce(is_foreign, 0)::DOUBLE AS is_foreign, coalesce(is_weekend, 0)::DOUBLE AS is_weekend,
       CASE merchant_category WHEN 'luxury' THEN 0.8 WHEN 'travel' THEN 0.5 WHEN 'online' THEN 0.4 WHEN 'atm' THEN 0.3
            WHEN 'restaurant' THEN 0.1 WHEN 'retail' THEN 0.1 WHEN 'utility' THEN 0 ELSE 0.2 END::DOUBLE
           AS merchant_risk,
       CASE channel WHEN 'web' THEN 0.3 WHEN 'atm' THEN 0.25 WHEN 'pos' THEN 0.1 ELSE 0.2 END::DOUBLE AS channel_risk,
       if(hour_of_day NOT BETWEEN 6 AND 22, 1, 0)::DOUBLE AS night_flag,
       if(abs(sin(angle)) > 1e-9, sin(angle), 0) AS hour_sin,
       if(abs(cos(angle)) > 1e-9, cos(angle), 0) AS hour_cos
FROM (SELECT *, 2 * pi() * hour_of_day / 24 AS angle FROM unique_transactions)
