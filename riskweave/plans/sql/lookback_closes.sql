-- uses: usable_closes
SELECT DATE '2025-06-30' AS as_of, * FROM usable_closes WHERE price_date BETWEEN as_of - 365 AND as_of
