-- uses: scored_book
SELECT (row_number() OVER (ORDER BY pd DESC, client_id))::INTEGER AS place,
       client_id, pd, decision, credit_score, missed_payments,
       CASE risk_level WHEN 'low' THEN 'Bajo' WHEN 'medium' THEN 'Medio' ELSE 'Alto' END AS risk_label,
       printf('%.1f%%', round_even(round(pd * 1000, 6), 0) / 10) AS pd_text,
       round_even(round(debt_ratio * 100, 9), 0)::HUGEINT || '%' AS debt_text,
       '$' || format('{:,}', income) AS income_text
FROM scored_book
QUALIFY place <= 10
