-- uses: borrower_features, macro_factors
WITH exposed AS (
    SELECT *, unnest((SELECT list(macro_factors) FROM macro_factors), recursive := true)
    FROM loan_book JOIN borrower_features USING (client_id)
)
SELECT scenario, client_id,
       unemployment / 10 * [0.1, 0.5, 0.2, 1.0][employment_code + 1] AS unemp_x_employment,
       unemployment / 10 * debt_ratio AS unemp_x_debt,
       rate / 10 * debt_ratio AS rate_x_debt,
       rate / 100 * if(loan_to_income > 10, 10, loan_to_income) AS rate_x_loan_income,
       stress * missed_payments AS stress_x_missed,
       dollar_rise / if(income_log < 1, 1, income_log) AS usdclp_x_income,
       copper_fall * region_risk AS copper_x_region,
       market * if(financial_burden IS NULL, NULL, least(greatest(financial_burden, 0), 5)) AS mkt_x_burden
FROM exposed
