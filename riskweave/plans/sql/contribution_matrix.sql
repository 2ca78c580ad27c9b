-- uses: explain_portfolio
SELECT * FROM explain_portfolio
PIVOT (max(contribution) FOR feature IN (
    'age', 'income_log', 'debt_ratio', 'employment_code', 'credit_maturity', 'num_loans', 'loan_to_income',
    'missed_payments', 'savings_ratio', 'financial_burden', 'payment_history_score', 'region_risk', 'rule_flag',
    'unemp_x_employment', 'unemp_x_debt', 'rate_x_debt', 'rate_x_loan_income', 'stress_x_missed', 'usdclp_x_income',
    'copper_x_region', 'mkt_x_burden'
) GROUP BY client_id, base_value)
