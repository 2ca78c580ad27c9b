-- uses: feature_matrix
WITH scaled AS (
    SELECT client_id,
           if(min(COLUMNS(* EXCLUDE (client_id))) OVER () = max(COLUMNS(* EXCLUDE (client_id))) OVER (), 0,
              (COLUMNS(* EXCLUDE (client_id)) - avg(COLUMNS(* EXCLUDE (client_id))) OVER ())
                  / stddev_pop(COLUMNS(* EXCLUDE (client_id))) OVER ())
    FROM feature_matrix
)
SELECT client_id, if(abs(COLUMNS(* EXCLUDE (client_id))) <= 1e-9, 0, COLUMNS(* EXCLUDE (client_id))) FROM scaled
