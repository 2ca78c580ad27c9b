-- uses: latest_borrower_lines AS loan_book, scored_book
SELECT client_id, line_id, pd, risk_level, decision, credit_score FROM scored_book
