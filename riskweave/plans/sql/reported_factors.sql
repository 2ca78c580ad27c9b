-- uses: borrower_main_factors
SELECT client_id,
       string_agg(feature, ',' ORDER BY place) FILTER (side = 'raising') AS raising_factors,
       string_agg(feature, ',' ORDER BY place) FILTER (side = 'lowering') AS lowering_factors,
       max(contribution) AS main_contribution
FROM borrower_main_factors
WHERE place <= 3
GROUP BY client_id
