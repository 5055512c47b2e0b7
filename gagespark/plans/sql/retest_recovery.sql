-- uses: clean_runs, clean_outcomes
WITH runs AS (
    SELECT test_id, failed, lead(passed) OVER (PARTITION BY serial ORDER BY test_start_time, test_id) AS next_passed
    FROM clean_runs
    WHERE serial NOT IN ('', 'CHECK-UNIT') AND test_start_time IS NOT NULL
), blames AS (
    SELECT DISTINCT test_id, parameter_name FROM clean_outcomes WHERE measured AND (value < lo OR value > hi)
)
SELECT parameter_name, count(*) AS n_failed, count(next_passed) AS n_retested,
       count(*) FILTER (next_passed) AS n_recovered, n_recovered / nullif(n_retested, 0) AS recovery_rate
FROM runs JOIN blames USING (test_id)
WHERE failed
GROUP BY parameter_name
