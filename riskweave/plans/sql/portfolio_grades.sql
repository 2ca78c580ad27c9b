-- uses: risk_run
SELECT count(*) AS total_clients, count(*) FILTER (risk_level = 'high') AS high_clients,
       high_clients / nullif(total_clients, 0) AS high_share, avg(pd) AS avg_pd,
       CASE WHEN avg_pd < 0.20 THEN 'controlled' WHEN avg_pd < 0.35 THEN 'moderate' WHEN avg_pd < 0.50 THEN 'high'
            WHEN avg_pd >= 0.50 THEN 'critical' END AS pd_grade,
       CASE WHEN high_share < 0.20 THEN 'normal' WHEN high_share < 0.35 THEN 'elevated'
            WHEN high_share >= 0.35 THEN 'critical' END AS concentration,
       CASE WHEN avg_pd > 0.25 THEN 'elevated' WHEN avg_pd > 0.15 THEN 'moderate'
            WHEN avg_pd <= 0.15 THEN 'controlled' END AS report_grade,
       (SELECT count(*) FROM score_transactions WHERE fraud_flag = 1) AS fraud_alerts,
       if((SELECT macro_stress FROM macro_context WHERE economy = 'home' AND scenario = 'normal') = 'high',
          'tighten', 'maintain') AS advice
FROM risk_run
