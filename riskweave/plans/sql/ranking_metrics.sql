-- uses: score_points
WITH sums AS (
    SELECT model_name, sum(labelled) AS n, sum(defaults) AS positives,
           sum((labelled - defaults) * (true_positives - defaults / 2)) AS won_pairs,
           sum(defaults * true_positives / predicted) AS precisions
    FROM score_points
    GROUP BY ALL
)
SELECT model_name, coalesce(n, 0)::BIGINT AS labelled, coalesce(positives, 0)::BIGINT AS defaults,
       if(positives BETWEEN 1 AND n - 1, round(won_pairs / positives / (n - positives), 4), NULL) AS auc_roc,
       if(positives BETWEEN 1 AND n - 1, round(precisions / positives, 4), NULL) AS auc_pr
FROM unnest(['lr', 'gbm', 'ensemble']) AS models (model_name) LEFT JOIN sums USING (model_name)
