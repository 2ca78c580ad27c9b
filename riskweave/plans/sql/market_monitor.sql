-- uses: symbol_figures
SELECT * EXCLUDE (as_of, last_date) FROM symbol_figures
