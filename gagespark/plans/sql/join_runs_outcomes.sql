SELECT test_id, serial_num, result, test_start_time, tester_name, product_code,
       outcome_id, parameter_name, description, comparator, param_value_float, lower_limit, upper_limit
FROM test_runs JOIN test_outcomes USING (test_id)
