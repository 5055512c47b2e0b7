-- Every row of the log with its numbers, whether it passed, and the first check that it fails.
-- uses: normalize_fields
WITH numbers AS (
    SELECT row_ord,
           TRY_CAST(regexp_extract(COLUMNS('_raw$'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') AS DOUBLE)
    FROM normalize_fields
), finite (row_ord, value, lower_limit, upper_limit) AS (
    SELECT row_ord, CASE WHEN isfinite(COLUMNS('_raw$')) THEN COLUMNS('_raw$') END FROM numbers
)
SELECT *,
       serial <> '' AND lower(result) IN ('pass', 'true') AS passed,
       CASE WHEN value_raw = '' THEN 'empty_value'
            WHEN value IS NULL THEN 'invalid_value'
            WHEN lower_raw = '' OR upper_raw = '' THEN 'empty_limit'
            WHEN lower_limit IS NULL THEN 'invalid_lower'
            WHEN upper_limit IS NULL THEN 'invalid_upper'
            WHEN parameter_name = '' OR description = '' THEN 'missing_field'
            WHEN comparator <> 'GELE' THEN 'other_comparator'
            ELSE 'ok' END AS status
FROM normalize_fields
JOIN finite USING (row_ord)
JOIN (SELECT row_ord, loaded_at FROM raw_measurements) USING (row_ord)
