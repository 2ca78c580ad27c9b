-- uses: default_probabilities
WITH scores AS (
    SELECT is_default, unnest(['lr', 'gbm', 'ensemble']) AS model_name, round(unnest([pd_lr, pd_gbm, pd]), 9) AS score
    FROM default_probabilities JOIN borrowers USING (client_id)
    WHERE is_default IN (0, 1)
), counts AS (
    SELECT model_name, score, count(*) AS labelled, count(*) FILTER (is_default = 1) AS defaults
    FROM scores
    GROUP BY ALL
)
SELECT *, row_number() OVER downwards AS point_no, (sum(labelled) OVER downwards)::BIGINT AS predicted,
       (sum(defaults) OVER downwards)::BIGINT AS true_positives
FROM counts
WINDOW downwards AS (PARTITION BY model_name ORDER BY score DESC)
