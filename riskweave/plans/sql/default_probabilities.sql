-- uses: feature_values, feature_order
WITH RECURSIVE vectors AS MATERIALIZED (
    SELECT client_id, list_value(*COLUMNS(* EXCLUDE (client_id))) AS inputs FROM feature_matrix
), splits AS MATERIALIZED (
    SELECT * FROM credit_trees JOIN feature_order USING (feature)
), walk AS (
    SELECT client_id, unnest((SELECT list({fold_no: fold_no, tree_no: tree_no, node_no: node_no})
                              FROM credit_trees WHERE node_no = 1), recursive := true)
    FROM feature_matrix
    UNION ALL
    SELECT client_id, fold_no, tree_no, 2 * node_no + (inputs[feature_no] > threshold)::INTEGER
    FROM walk JOIN splits USING (fold_no, tree_no, node_no) JOIN vectors USING (client_id)
), margins AS (
    SELECT client_id, fold_no, 'gbm' AS learner, any_value(gbm_intercept) + sum(leaf_value) AS score
    FROM walk JOIN credit_trees USING (fold_no, tree_no, node_no) JOIN credit_folds USING (fold_no)
    WHERE is_leaf
    GROUP BY ALL
    UNION ALL
    SELECT client_id, fold_no, 'lr', any_value(lr_intercept) + sum(weight * (input - center) / spread)
    FROM (SELECT fold_no, lr_intercept, unnest(lr_terms, recursive := true) FROM credit_folds)
    JOIN feature_values USING (feature)
    GROUP BY ALL
), knots AS (
    SELECT fold_no, 'lr' AS learner, unnest(lr_knots, recursive := true) FROM credit_folds
    UNION ALL
    SELECT fold_no, 'gbm', unnest(gbm_knots, recursive := true) FROM credit_folds
), segments AS (
    SELECT *, if(row_number() OVER rising = 1, '-inf'::DOUBLE, margin) AS starts_at,
           coalesce((lead(probability) OVER rising - probability) / (lead(margin) OVER rising - margin), 0) AS slope
    FROM knots
    WINDOW rising AS (PARTITION BY fold_no, learner ORDER BY margin)
), calibrated AS (
    SELECT client_id, m.learner, probability + slope * greatest(score - margin, 0) AS probability
    FROM margins AS m
    ASOF JOIN segments AS s ON m.fold_no = s.fold_no AND m.learner = s.learner AND score >= starts_at
)
SELECT client_id, avg(probability) FILTER (learner = 'lr') AS pd_lr,
       avg(probability) FILTER (learner = 'gbm') AS pd_gbm, 0.4 * pd_lr + 0.6 * pd_gbm AS pd
FROM calibrated
GROUP BY client_id
