-- uses: forecast_factors AS macro_factors, score_borrowers, borrower_fraud_alerts
SELECT score_borrowers.*, flagged_transactions FROM score_borrowers JOIN borrower_fraud_alerts USING (client_id)
