-- uses: retained_rows
SELECT row_ord, coalesce(COLUMNS(* EXCLUDE (row_ord, loaded_at)), '')
FROM raw_measurements
WHERE row_ord IN (SELECT row_ord FROM retained_rows)
