-- uses: log_rows, ranked_runs
WITH units AS (
    SELECT max_runs::INT AS max_runs, parameter_name, serial, count(*) AS n, max(value) - min(value) AS value_range
    FROM log_rows
    JOIN (SELECT *, unnest(range(greatest(run_rank, 2), 7)) AS max_runs FROM ranked_runs) USING (serial, test_id)
    WHERE passed AND status = 'ok'
    GROUP BY ALL
), results AS (
    SELECT max_runs, parameter_name, sum(n)::BIGINT AS count, count(*) AS n_units, avg(value_range) AS mean_range
    FROM units
    GROUP BY ALL
)
SELECT r.*, d2, if(d2 > 0 AND isfinite(d2), mean_range / d2, NULL) AS repeatability
FROM results r ASOF LEFT JOIN d2_lookup d ON r.max_runs = d.n_trials AND r.n_units >= d.n_units
