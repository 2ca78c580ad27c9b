-- uses: scored_book, score_transactions
SELECT client_id, transaction_id, pd, risk_level, decision, credit_score, missed_payments,
       amount, fraud_score, fraud_category
FROM scored_book SEMI JOIN report_requests USING (client_id) LEFT JOIN score_transactions USING (client_id)
