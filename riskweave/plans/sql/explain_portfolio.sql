-- uses: feature_values
-- Each leaf is a game among the few features on its path. Sets of them are bit masks, and all are enumerated.
WITH fold AS (
    SELECT * FROM credit_folds ORDER BY fold_no LIMIT 1
), nodes AS (
    SELECT * FROM credit_trees SEMI JOIN fold USING (fold_no)
), ancestors AS (
    SELECT tree_no, node_no AS leaf_no, leaf_value, node_no >> unnest(range(length(bin(node_no)) - 1)) AS child_no
    FROM nodes
    WHERE is_leaf
), conditions AS (
    SELECT a.tree_no, leaf_no, a.leaf_value, feature,
           coalesce(max(threshold) FILTER (child_no % 2 = 1), '-inf') AS above,
           coalesce(min(threshold) FILTER (child_no % 2 = 0), 'inf') AS at_most,
           1 << (row_number() OVER (leaf ORDER BY feature) - 1) AS player, (count(*) OVER leaf)::INTEGER AS players
    FROM ancestors AS a JOIN nodes ON nodes.tree_no = a.tree_no AND nodes.node_no = child_no >> 1
    GROUP BY a.tree_no, leaf_no, a.leaf_value, feature
    WINDOW leaf AS (PARTITION BY a.tree_no, leaf_no)
), background AS (
    UNPIVOT (SELECT generate_subscripts(background, 1) AS row_no, unnest(background, recursive := true) FROM fold)
    ON COLUMNS(* EXCLUDE (row_no)) INTO NAME feature VALUE input
), background_patterns AS (
    SELECT tree_no, leaf_no, leaf_value, players, row_no,
           bit_or(if(input > above AND input <= at_most, player, 0)) AS met
    FROM background JOIN conditions USING (feature)
    GROUP BY ALL
), worths AS (
    SELECT tree_no, leaf_no, own, coalition,
           avg(if((own & coalition) | (met & ~coalition) = (1 << players) - 1, leaf_value, 0)) AS worth
    FROM (SELECT *, unnest(range(1 << players)) AS coalition
          FROM (SELECT *, unnest(range(1 << players)) AS own FROM background_patterns))
    GROUP BY ALL
), payouts AS (
    SELECT c.tree_no, c.leaf_no, smaller.own, feature,
           sum((larger.worth - smaller.worth) * factorial(bit_count(smaller.coalition))
               * factorial(players - bit_count(larger.coalition)) / factorial(players)) AS payout
    FROM conditions AS c
    JOIN worths AS smaller USING (tree_no, leaf_no)
    JOIN worths AS larger ON (larger.tree_no, larger.leaf_no, larger.own, larger.coalition)
                           = (c.tree_no, c.leaf_no, smaller.own, smaller.coalition | player)
    GROUP BY ALL
), borrower_patterns AS (
    SELECT client_id, tree_no, leaf_no, bit_or(if(input > above AND input <= at_most, player, 0)) AS own
    FROM feature_values JOIN conditions USING (feature)
    GROUP BY ALL
), totals AS (
    SELECT client_id, feature, sum(payout) AS total
    FROM borrower_patterns JOIN payouts USING (tree_no, leaf_no, own)
    GROUP BY ALL
)
SELECT client_id, feature, if(abs(total) > 1e-9, total, 0) AS contribution,
       (SELECT gbm_intercept FROM fold) + (SELECT sum(leaf_value) FROM nodes WHERE node_no = 1)
           + (SELECT coalesce(sum(worth), 0) FROM worths WHERE own = 0 AND coalition = 0) AS base_value
FROM feature_values LEFT JOIN totals USING (client_id, feature)
