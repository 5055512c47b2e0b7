-- uses: clean_runs
WITH flagged AS (
    SELECT *, test_start_time > INTERVAL 30 MINUTES
              + lag(test_start_time) OVER (PARTITION BY serial, tester_name ORDER BY test_start_time) AS opens
    FROM clean_runs
    WHERE serial <> '' AND tester_name <> '' AND test_start_time IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY serial, tester_name ORDER BY test_start_time) AS session_no
    FROM flagged
)
SELECT serial, tester_name, min(test_start_time) AS session_start, max(test_start_time) AS session_end,
       count(*) AS n_runs, count(*) FILTER (passed) AS n_passed
FROM numbered
GROUP BY serial, tester_name, session_no
HAVING n_passed >= 3
