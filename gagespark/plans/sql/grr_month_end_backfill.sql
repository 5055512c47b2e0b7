-- uses: log_rows
WITH known AS (
    SELECT *, max(test_time) OVER (PARTITION BY month, serial, test_id) AS run_time
    FROM (SELECT DISTINCT date_trunc('month', loaded_at)::DATE AS month FROM raw_measurements)
    JOIN log_rows ON passed AND date_trunc('month', loaded_at) <= month
), kept AS (
    SELECT * FROM known
    QUALIFY dense_rank() OVER (PARTITION BY month, serial ORDER BY run_time DESC, test_id DESC) <= 3
), units AS (
    SELECT month, parameter_name, serial, count(*) AS n, max(value) - min(value) AS value_range
    FROM kept
    WHERE status = 'ok'
    GROUP BY ALL
)
SELECT month, parameter_name, sum(n)::BIGINT AS count, count(*) AS n_units, avg(value_range) / 1.714 AS repeatability
FROM units
GROUP BY ALL
