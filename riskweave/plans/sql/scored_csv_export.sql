-- uses: scored_book
SELECT * REPLACE (nullif(employment_status, '') AS employment_status, nullif(region, '') AS region) FROM scored_book
