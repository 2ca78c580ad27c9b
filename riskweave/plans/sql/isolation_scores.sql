-- uses: transaction_features
WITH RECURSIVE vectors AS MATERIALIZED (
    SELECT transaction_id, list_value(*COLUMNS(* EXCLUDE (transaction_id))) AS inputs FROM transaction_features
), splits AS MATERIALIZED (
    SELECT *, list_position(['amount_log', 'is_foreign', 'is_weekend', 'merchant_risk', 'channel_risk', 'night_flag',
                             'hour_sin', 'hour_cos'], feature) AS feature_no
    FROM fraud_trees
    WHERE NOT is_leaf
), walk AS (
    SELECT transaction_id, unnest((SELECT list(DISTINCT tree_no) FROM fraud_trees)) AS tree_no, 1::BIGINT AS node_no
    FROM transaction_features
    UNION ALL
    SELECT transaction_id, tree_no, 2 * node_no + (inputs[feature_no] > threshold)::INTEGER
    FROM walk JOIN splits USING (tree_no, node_no) JOIN vectors USING (transaction_id)
), nodes AS (
    SELECT *, length(bin(node_no)) - 1 AS depth,
           if(sample_rows <= 2, sample_rows - 1,
              2 * (ln(sample_rows - 1) + 0.5772156649015329) - 2 * (sample_rows - 1) / sample_rows) AS rest
    FROM fraud_trees
), raw AS (
    SELECT transaction_id, avg(depth + rest) AS mean_path,
           -pow(2, -mean_path / (SELECT max(rest) FROM nodes WHERE node_no = 1)) AS raw_score
    FROM walk JOIN nodes USING (tree_no, node_no)
    WHERE is_leaf
    GROUP BY transaction_id
)
SELECT *, 1 - (raw_score - min(raw_score) OVER ()) / (max(raw_score) OVER () - min(raw_score) OVER () + 1e-9)
              AS anomaly_score
FROM raw
