SELECT DISTINCT ON (transaction_id) * FROM card_transactions
