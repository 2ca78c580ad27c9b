-- uses: score_borrowers
SELECT * FROM loan_book JOIN score_borrowers USING (client_id)
