-- uses: score_points
SELECT point_no, score AS threshold, predicted, true_positives, true_positives / predicted AS precision_rate,
       true_positives / nullif(max(true_positives) OVER (), 0) AS recall_rate
FROM score_points
WHERE model_name = 'ensemble'
