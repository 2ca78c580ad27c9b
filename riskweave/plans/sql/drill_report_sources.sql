-- uses: risk_run
SELECT client_id, pd, decision,
       CASE WHEN client_id % 5 = 0 THEN 'template' WHEN client_id % 3 = 0 THEN 'hosted'
            WHEN client_id % 2 = 0 THEN 'local' ELSE 'template' END AS report_source
FROM risk_run
