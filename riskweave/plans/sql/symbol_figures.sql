-- uses: lookback_closes
WITH series AS (
    SELECT as_of, symbol, max(price_date) AS last_date, list(close_price ORDER BY price_date DESC) AS closes
    FROM lookback_closes
    GROUP BY as_of, symbol
), moves AS (
    SELECT *, [closes[i] / closes[i + 1] - 1 FOR i IN range(1, len(closes))] AS steps,
           closes[1] / closes[-1] - 1 AS total,
           if(symbol = 'usdclp', total, -total) AS harm
    FROM series
)
SELECT as_of, symbol, last_date,
       round_even(closes[1] * 1e4, 0) / 1e4 AS last_price,
       round_even(total * 1e4, 0) / 1e4 AS period_return,
       if(len(steps) >= 21, round_even(list_stddev_samp(steps[:21]) * sqrt(252) * 1e4, 0) / 1e4, NULL) AS volatility,
       round_even((closes[1] / list_max(closes) - 1) * 1e4, 0) / 1e4 AS drawdown,
       CASE WHEN len(steps) < 60 THEN 'neutral'
            WHEN list_avg(steps[:20]) > 1.001 * list_avg(steps[:60]) THEN 'up'
            WHEN list_avg(steps[:20]) < 0.999 * list_avg(steps[:60]) THEN 'down'
            ELSE 'neutral' END AS trend,
       CASE WHEN harm >= if(symbol = 'copper', 0.25, 0.20) THEN 'EXTREMO'
            WHEN harm >= if(symbol = 'copper', 0.15, 0.10) THEN 'ALTO'
            ELSE 'NORMAL' END AS alert
FROM moves
