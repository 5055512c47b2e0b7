-- The rows that each file's study retains, and whether they are valid.
-- uses: export_rows
SELECT *, coalesce(
           comparator = 'GELE' AND parameter_name <> '' AND description <> ''
           AND isfinite(value_number) AND isfinite(lower_number) AND isfinite(upper_number), false
       ) AS is_valid
FROM (
    SELECT *, max(test_time) OVER (PARTITION BY file_id, serial, test_id) AS run_time
    FROM export_rows
    WHERE serial <> '' AND lower(result) IN ('pass', 'true')
)
QUALIFY dense_rank() OVER (PARTITION BY file_id, serial ORDER BY run_time DESC, test_id DESC) <= 3
