SELECT * REPLACE (if(isfinite(debt_ratio), debt_ratio, NULL) AS debt_ratio,
                  if(isfinite(savings_ratio), savings_ratio, NULL) AS savings_ratio)
FROM borrowers
