-- uses: loan_book
SELECT client_id,
       CASE employment_status WHEN 'employed' THEN 0 WHEN 'retired' THEN 2 WHEN 'unemployed' THEN 3
            ELSE 1 END AS employment_code,
       CASE region WHEN 'RM' THEN 0 WHEN 'Antofagasta' THEN 0.02 WHEN 'Valparaíso' THEN 0.05 WHEN 'Biobío' THEN 0.10
            WHEN 'Maule' THEN 0.12 WHEN 'Araucanía' THEN 0.18 ELSE 0.10 END::DOUBLE AS region_risk,
       if(income >= 0, ln(1 + income::DOUBLE), NULL) AS income_log,
       if(credit_history_months >= 0, ln(1 + credit_history_months::DOUBLE), NULL) AS credit_maturity,
       if(loan_amount IS NULL OR income IS NULL, NULL,
          least(greatest(loan_amount / greatest(income, 1), 0), 20)) AS loan_to_income,
       debt_ratio * loan_to_income AS financial_burden,
       if(missed_payments IS NULL, NULL, least(greatest(1 - missed_payments / 12, 0), 1)) AS payment_history_score,
       if(debt_ratio > 0.70 OR missed_payments >= 3 OR employment_code = 3, 1, 0) AS rule_flag
FROM loan_book
