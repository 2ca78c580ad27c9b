-- uses: default_probabilities
SELECT *,
       CASE WHEN pd <= 0.30 THEN 'low' WHEN pd <= 0.60 THEN 'medium' ELSE 'high' END AS risk_level,
       CASE WHEN pd <= 0.30 THEN 'APROBAR' WHEN pd <= 0.60 THEN 'REVISAR' ELSE 'RECHAZAR' END AS decision,
       least(greatest(round_even(850 - 700 * pd::DECIMAL(5, 4), 0), 300), 850)::INTEGER AS credit_score
FROM (SELECT client_id, round_even(COLUMNS('^pd') * 1e4, 0) / 1e4 FROM default_probabilities)
