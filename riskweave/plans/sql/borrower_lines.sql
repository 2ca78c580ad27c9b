-- uses: line_fields
SELECT line_id, file_name, landed_at, bigints[1] AS client_id, ints[2] AS age, bigints[3] AS income,
       doubles[4] AS debt_ratio, texts[5] AS employment_status, ints[6] AS credit_history_months, ints[7] AS num_loans,
       bigints[8] AS loan_amount, ints[9] AS missed_payments, doubles[10] AS savings_ratio, texts[11] AS region,
       dates[12] AS origination_date, ints[13] AS is_default,
       CASE WHEN len(texts) IS DISTINCT FROM 13 THEN 'bad_shape'
            WHEN client_id IS NULL OR list_count(texts) <> list_count([employment_status, region])
                + list_count([origination_date])
                + list_count([client_id, age, income, debt_ratio, credit_history_months, num_loans, loan_amount,
                              missed_payments, savings_ratio, is_default]) THEN 'bad_value' END AS fault
FROM line_fields
WHERE feed = 'borrowers' AND line_no <> 1
