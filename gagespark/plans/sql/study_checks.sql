-- uses: limit_consistency, resolve_tester
WITH failed (check_name, parameter_name, observed) AS (
    SELECT 'inconsistent_lower', parameter_name, n_lower FROM limit_consistency WHERE n_lower > 1
    UNION ALL SELECT 'inconsistent_upper', parameter_name, n_upper FROM limit_consistency WHERE n_upper > 1
    UNION ALL SELECT 'empty_input', '', 0 WHERE NOT EXISTS (FROM raw_measurements)
    UNION ALL SELECT 'no_valid_measurement', '', 0 WHERE NOT EXISTS (FROM limit_consistency)
    UNION ALL SELECT 'no_tester_name', '', 0 FROM resolve_tester WHERE tester_name IS NULL
)
SELECT false AS forced, *, 'error' AS severity FROM failed
UNION ALL
SELECT true, *, if(check_name LIKE 'inconsistent%', 'warning', 'error') FROM failed
