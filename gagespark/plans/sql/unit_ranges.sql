-- uses: valid_measurements
SELECT parameter_name, serial, count(*) AS n, max(value) - min(value) AS value_range
FROM valid_measurements
GROUP BY ALL
