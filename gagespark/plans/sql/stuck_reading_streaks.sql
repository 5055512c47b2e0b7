-- uses: readings
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY tester_name, parameter_name ORDER BY test_start_time, outcome_id)
              - row_number() OVER (PARTITION BY tester_name, parameter_name, value ORDER BY test_start_time, outcome_id)
              AS streak
    FROM readings
    WHERE tester_name <> '' AND test_start_time IS NOT NULL AND lo < hi
)
SELECT first(outcome_id ORDER BY test_start_time, outcome_id) AS first_outcome_id, tester_name, parameter_name, value,
       min(test_start_time) AS first_time, max(test_start_time) AS last_time,
       count(DISTINCT test_id) AS n_runs, count(DISTINCT serial) AS n_units
FROM numbered
GROUP BY tester_name, parameter_name, value, streak
HAVING n_runs >= 5
