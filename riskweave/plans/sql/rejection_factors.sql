-- uses: score_borrowers, reported_factors
SELECT client_id, pd, raising_factors, lowering_factors, main_contribution
FROM score_borrowers JOIN reported_factors USING (client_id)
WHERE decision = 'RECHAZAR'
