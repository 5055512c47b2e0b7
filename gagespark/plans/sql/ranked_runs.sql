-- Every passing run, numbered from its unit's newest.
-- uses: distinct_runs
SELECT *, row_number() OVER (PARTITION BY serial ORDER BY run_time DESC, test_id DESC)::INT AS run_rank
FROM distinct_runs
