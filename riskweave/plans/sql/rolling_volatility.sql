-- uses: daily_returns
SELECT symbol, price_date,
       if(count(daily_return) OVER recent = 21,
          round_even(stddev_samp(daily_return) OVER recent * sqrt(252) * 1e4, 0) / 1e4, NULL) AS volatility,
       coalesce(volatility > 0.30, false) AS is_volatile
FROM usable_closes LEFT JOIN daily_returns USING (symbol, price_date)
WINDOW recent AS (PARTITION BY symbol ORDER BY price_date ROWS 20 PRECEDING)
