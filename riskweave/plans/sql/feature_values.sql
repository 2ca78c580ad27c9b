-- uses: feature_matrix
UNPIVOT feature_matrix ON COLUMNS(* EXCLUDE (client_id)) INTO NAME feature VALUE input
