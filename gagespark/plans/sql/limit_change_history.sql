-- uses: readings
WITH flagged AS (
    SELECT *, [lower_limit, upper_limit] IS DISTINCT FROM lag([lower_limit, upper_limit]) OVER (
               PARTITION BY tester_name, parameter_name, description ORDER BY test_start_time, outcome_id
           ) AS changed
    FROM readings
    WHERE tester_name <> '' AND description <> '' AND test_start_time IS NOT NULL
), numbered AS (
    SELECT *, count_if(changed) OVER (
               PARTITION BY tester_name, parameter_name, description ORDER BY test_start_time, outcome_id
           )::INT AS period_no
    FROM flagged
)
SELECT tester_name, parameter_name, description, period_no, lower_limit, upper_limit,
       min(test_start_time) AS valid_from,
       lead(valid_from) OVER (PARTITION BY tester_name, parameter_name, description ORDER BY period_no) AS valid_to,
       count(*) AS n_readings
FROM numbered
GROUP BY tester_name, parameter_name, description, period_no, lower_limit, upper_limit
