-- uses: clean_runs
SELECT 'copied_run_rows' AS check_name, count(*) - count(DISTINCT test_id) AS n_found FROM test_runs
UNION ALL SELECT 'runs_without_outcomes', count(*) FROM clean_runs ANTI JOIN test_outcomes USING (test_id)
UNION ALL SELECT 'runs_without_serial', count(*) FROM clean_runs WHERE serial = ''
UNION ALL SELECT 'runs_without_tester', count(*) FROM clean_runs WHERE tester_name = ''
UNION ALL SELECT 'runs_without_start', count(*) FROM clean_runs WHERE test_start_time IS NULL
UNION ALL SELECT 'runs_loaded_late', count(*) FROM clean_runs WHERE loaded_at > test_start_time + INTERVAL 24 HOURS
UNION ALL SELECT 'outcomes_without_run', count(*) FROM test_outcomes ANTI JOIN test_runs USING (test_id)
UNION ALL
SELECT 'repeated_outcomes', (SELECT count(*) FROM test_outcomes) - count(*)
FROM (SELECT DISTINCT * EXCLUDE (outcome_id, loaded_at) FROM test_outcomes)
