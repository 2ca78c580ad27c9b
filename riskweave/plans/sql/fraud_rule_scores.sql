-- uses: unique_transactions
SELECT transaction_id,
       (amount > 2000000) IS TRUE AS large_amount,
       (is_foreign <> 0 AND amount > 500000) IS TRUE AS foreign_amount,
       (hour_of_day < 4 AND amount > 200000) IS TRUE AS night_amount,
       (is_foreign <> 0 AND merchant_category = 'luxury') IS TRUE AS foreign_luxury,
       (30 * large_amount::INTEGER + 25 * foreign_amount::INTEGER + 20 * night_amount::INTEGER
           + 20 * foreign_luxury::INTEGER) / 100 AS rule_score
FROM unique_transactions
