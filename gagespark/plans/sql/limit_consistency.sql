-- uses: valid_measurements
SELECT parameter_name, count(DISTINCT lower_limit) AS n_lower, count(DISTINCT upper_limit) AS n_upper,
       n_lower = 1 AND n_upper = 1 AS consistent
FROM valid_measurements
GROUP BY parameter_name
