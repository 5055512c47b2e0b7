-- uses: log_rows
WITH kept AS (
    SELECT * FROM (
        SELECT *, max(test_time) OVER (PARTITION BY tester_name, serial, test_id) AS run_time
        FROM log_rows
        WHERE passed AND tester_name <> ''
    )
    QUALIFY dense_rank() OVER (PARTITION BY tester_name, serial ORDER BY run_time DESC, test_id DESC) <= 3
), units AS (
    SELECT tester_name, parameter_name, serial, count(*) AS n, max(value) - min(value) AS value_range,
           first(lower_limit ORDER BY test_time DESC, row_ord DESC) AS lo,
           first(upper_limit ORDER BY test_time DESC, row_ord DESC) AS hi
    FROM kept
    WHERE status = 'ok'
    GROUP BY ALL
), testers AS (
    SELECT tester_name, parameter_name, sum(n)::BIGINT AS count, count(*) AS n_units,
           arg_min(lo, serial) AS lower_limit, arg_min(hi, serial) AS upper_limit,
           avg(value_range) / 1.714 AS repeatability
    FROM units
    GROUP BY ALL
)
SELECT *, 100 * repeatability / nullif(abs(upper_limit - lower_limit), 0) AS tolerance_pct,
       repeatability / median(nullif(repeatability, 0)) OVER (PARTITION BY parameter_name) AS vs_median
FROM testers
