-- uses: scored_book
WITH ranked AS (
    SELECT date_trunc('quarter', origination_date)::DATE AS quarter_start, is_default, pd,
           rank() OVER (PARTITION BY quarter_start ORDER BY pd)
               + (count(*) OVER (PARTITION BY quarter_start, pd) - 1) / 2 AS mid_rank
    FROM scored_book
    WHERE is_default IN (0, 1)
)
SELECT quarter_start, count(*) AS labelled, count(*) FILTER (is_default = 1) AS defaults,
       avg(is_default) AS default_rate, avg(pd) AS avg_pd,
       (sum(mid_rank * is_default) - defaults * (defaults + 1) / 2) / nullif(defaults * (labelled - defaults), 0)
           AS auc_roc
FROM ranked
GROUP BY quarter_start
