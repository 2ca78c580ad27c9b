-- uses: explain_portfolio, feature_order
SELECT client_id, side,
       (row_number() OVER (PARTITION BY client_id, side
                           ORDER BY round(if(side = 'raising', -contribution, contribution), 9), feature_no))::INTEGER
           AS place,
       feature, round_even(contribution * 1e4, 0) / 1e4 AS contribution,
       round_even(base_value * 1e4, 0) / 1e4 AS base_value
FROM (SELECT *, unnest(['raising', 'lowering']) AS side FROM explain_portfolio JOIN feature_order USING (feature))
QUALIFY place <= 5
