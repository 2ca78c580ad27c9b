-- uses: forecast_factors AS macro_factors, scored_book
SELECT client_id, pd, risk_level, decision, credit_score, (debt_ratio > 0.5) IS TRUE AS debt_elevated,
       (missed_payments > 2) IS TRUE AS payment_warning
FROM scored_book
