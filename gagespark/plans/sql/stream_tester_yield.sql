-- uses: clean_runs
SELECT tester_name, time_bucket(INTERVAL 8 HOURS, test_start_time) AS shift_start,
       count(*) FILTER (NOT late) AS n_runs, count(*) FILTER (NOT late AND passed) AS n_passed,
       count(*) FILTER (late) AS n_late, n_passed / nullif(n_runs, 0) AS pass_rate
FROM (SELECT *, loaded_at > test_start_time + INTERVAL 24 HOURS AS late FROM clean_runs)
WHERE test_start_time IS NOT NULL
GROUP BY 1, 2
