-- The outcomes with trimmed text, their limits in order as lo and hi, and whether they are measurements.
SELECT *, least(lower_limit, upper_limit) AS lo, greatest(lower_limit, upper_limit) AS hi,
       parameter_name <> '' AND comparator = 'GELE' AND isfinite(lower_limit) AND isfinite(upper_limit) AS two_sided,
       two_sided AND isfinite(value) AS measured
FROM (
    SELECT outcome_id, test_id, param_value_float AS value, lower_limit, upper_limit, loaded_at,
           regexp_replace(coalesce(COLUMNS(['parameter_name', 'description', 'comparator']), ''),
                          '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')
    FROM test_outcomes
)
