-- uses: rank_parameters
SELECT rank AS record_no, parameter_name, count::VARCHAR AS count,
       coalesce(printf('%.5f', COLUMNS(* EXCLUDE (rank, parameter_name, count))), '')
FROM rank_parameters
