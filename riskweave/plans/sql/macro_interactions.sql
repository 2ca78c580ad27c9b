-- uses: forecast_factors AS macro_factors, interactions
SELECT * FROM interactions
