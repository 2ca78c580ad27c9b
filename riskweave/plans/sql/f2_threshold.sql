-- uses: precision_recall_curve
SELECT threshold, predicted, precision_rate, recall_rate,
       5 * precision_rate * recall_rate / (4 * precision_rate + recall_rate + 1e-9) AS f2
FROM precision_recall_curve
WHERE recall_rate IS NOT NULL
ORDER BY f2 DESC, threshold
LIMIT 1
