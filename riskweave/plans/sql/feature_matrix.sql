-- uses: interactions
SELECT client_id, coalesce(COLUMNS(* EXCLUDE (client_id))::DOUBLE, 0)
FROM (
    SELECT client_id, age, income_log, debt_ratio, employment_code, credit_maturity, num_loans, loan_to_income,
           missed_payments, savings_ratio, financial_burden, payment_history_score, region_risk, rule_flag,
           interactions.* EXCLUDE (scenario, client_id)
    FROM loan_book JOIN borrower_features USING (client_id) JOIN interactions USING (client_id)
    WHERE scenario = 'normal'
)
