-- uses: scored_book, score_transactions
WITH accounts AS (
    SELECT client_id, sum(fraud_flag) AS flagged, arg_max(fraud_category, fraud_score) AS category
    FROM score_transactions
    GROUP BY client_id
)
SELECT decision, coalesce(category, 'none') AS worst_category, count(*) AS total_clients,
       coalesce(sum(loan_amount), 0)::BIGINT AS loan_total, coalesce(sum(flagged), 0)::BIGINT AS flagged_transactions
FROM scored_book LEFT JOIN accounts USING (client_id)
GROUP BY ALL
