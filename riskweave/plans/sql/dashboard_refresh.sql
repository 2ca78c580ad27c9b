-- uses: risk_run
WITH labels (panel, category, display_label) AS (
    VALUES ('risk_level', 'low', 'Bajo'), ('risk_level', 'medium', 'Medio'), ('risk_level', 'high', 'Alto'),
           ('decision', 'APROBAR', 'APROBAR'), ('decision', 'REVISAR', 'REVISAR'), ('decision', 'RECHAZAR', 'RECHAZAR'),
           ('fraud_category', 'normal', 'Normal'), ('fraud_category', 'suspicious', 'Sospechoso'),
           ('fraud_category', 'high_risk', 'Alto Riesgo'), ('fraud_category', 'critical', 'Crítico')
), counts (panel, category, n) AS (
    SELECT 'risk_level', risk_level, count(*) FROM risk_run GROUP BY ALL
    UNION ALL
    SELECT 'decision', decision, count(*) FROM risk_run GROUP BY ALL
    UNION ALL
    SELECT 'fraud_category', fraud_category, count(*) FROM score_transactions GROUP BY ALL
)
SELECT labels.*, coalesce(n, 0) AS row_count, row_count / sum(n) OVER (PARTITION BY panel) AS share
FROM labels LEFT JOIN counts USING (panel, category)
