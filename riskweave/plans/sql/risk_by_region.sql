-- uses: scored_book
SELECT region, count(*) AS total_clients, avg(pd) AS avg_pd, count(*) FILTER (risk_level = 'high') AS high_clients,
       high_clients / total_clients AS high_share,
       (row_number() OVER (ORDER BY round(avg(pd), 9) DESC, region NULLS LAST))::INTEGER AS place
FROM scored_book
GROUP BY region
