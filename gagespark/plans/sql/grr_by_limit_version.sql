-- uses: valid_measurements
SELECT parameter_name, description, lower_limit, upper_limit, sum(n)::BIGINT AS count, count(*) AS n_units,
       avg(value_range) / 1.714 AS repeatability,
       100 * repeatability / nullif(abs(upper_limit - lower_limit), 0) AS tolerance_pct,
       count(*) OVER (PARTITION BY parameter_name) AS n_versions
FROM (
    SELECT parameter_name, description, lower_limit, upper_limit, serial,
           count(*) AS n, max(value) - min(value) AS value_range
    FROM valid_measurements
    GROUP BY ALL
)
GROUP BY parameter_name, description, lower_limit, upper_limit
