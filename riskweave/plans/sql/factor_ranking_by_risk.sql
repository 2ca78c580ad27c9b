-- uses: score_borrowers, reported_factors
SELECT risk_level, feature, avg(contribution) AS mean_contribution, avg(abs(contribution)) AS mean_size,
       count(*) FILTER (split_part(raising_factors, ',', 1) = feature) AS main_factor_clients,
       (row_number() OVER (PARTITION BY risk_level ORDER BY round(mean_size, 9) DESC, feature))::INTEGER AS place
FROM explain_portfolio JOIN score_borrowers USING (client_id) JOIN reported_factors USING (client_id)
GROUP BY risk_level, feature
