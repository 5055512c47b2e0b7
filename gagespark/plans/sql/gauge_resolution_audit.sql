-- uses: readings
WITH distinct_values AS (
    SELECT parameter_name, lower_limit, upper_limit, value, count(*) AS n,
           value - lag(value) OVER (PARTITION BY parameter_name, lower_limit, upper_limit ORDER BY value) AS gap
    FROM readings
    WHERE lo < hi
    GROUP BY parameter_name, lower_limit, upper_limit, value
)
SELECT parameter_name, lower_limit, upper_limit, sum(n)::BIGINT AS n_readings, count(*) AS n_distinct,
       min(gap) AS step, 100 * step / abs(upper_limit - lower_limit) AS step_pct,
       first(value ORDER BY n DESC, value) AS top_value, max(n) / n_readings AS top_share
FROM distinct_values
GROUP BY parameter_name, lower_limit, upper_limit
