-- uses: clean_outcomes
SELECT parameter_name, lower_limit, upper_limit, count(*) AS n_outcomes,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at, min(arrival) = 1 AS is_first
FROM (
    SELECT *, row_number() OVER (PARTITION BY parameter_name ORDER BY loaded_at, outcome_id) AS arrival
    FROM clean_outcomes
    WHERE two_sided
)
GROUP BY parameter_name, lower_limit, upper_limit
QUALIFY count(*) OVER (PARTITION BY parameter_name) > 1
