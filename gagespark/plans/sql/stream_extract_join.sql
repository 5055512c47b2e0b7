SELECT outcome_id, test_id, serial_num, test_start_time, tester_name,
       parameter_name, description, param_value_float, lower_limit, upper_limit
FROM (SELECT DISTINCT * FROM test_runs) r JOIN test_outcomes o USING (test_id)
WHERE result = 'pass' AND comparator = 'GELE' AND lower_limit <> upper_limit
  AND o.loaded_at BETWEEN r.loaded_at - INTERVAL 24 HOURS AND r.loaded_at + INTERVAL 24 HOURS
