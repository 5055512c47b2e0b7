-- uses: unit_ranges
SELECT parameter_name, row_number() OVER worst::INT AS unit_rank, serial, value_range,
       value_range / sum(value_range) OVER (PARTITION BY parameter_name) AS range_share,
       avg(value_range) OVER others / 1.714 AS repeatability_without
FROM unit_ranges
WINDOW worst AS (PARTITION BY parameter_name ORDER BY value_range DESC, serial),
       others AS (PARTITION BY parameter_name ORDER BY serial
                  ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW)
QUALIFY unit_rank <= 5 AND value_range > 0
