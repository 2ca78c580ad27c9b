-- uses: scored_book
SELECT count(*) AS total_clients, avg(is_default) FILTER (is_default IN (0, 1)) AS default_rate,
       avg(pd) AS avg_pd, avg(credit_score) AS avg_credit_score,
       count(*) FILTER (decision = 'REVISAR') AS review_clients,
       count(*) FILTER (decision = 'RECHAZAR') AS rejected_clients,
       avg((risk_level = 'low')::INTEGER) AS low_share,
       avg((risk_level = 'medium')::INTEGER) AS medium_share,
       avg((risk_level = 'high')::INTEGER) AS high_share
FROM scored_book
