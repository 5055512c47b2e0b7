-- uses: unit_ranges
SELECT parameter_name, count(*) AS n_units, avg(value_range) AS mean_range,
       avg(value_range) / 1.714 AS repeatability
FROM unit_ranges
GROUP BY ALL
