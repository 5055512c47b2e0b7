-- uses: parameter_specs
SELECT parameter_name, description, lo AS lower_limit, hi AS upper_limit, inverted,
       lo - (hi - lo) * 1e-1 AS y_min, hi + (hi - lo) * 1e-1 AS y_max
FROM (
    SELECT parameter_name, description, lower_limit > upper_limit AS inverted,
           least(lower_limit, upper_limit) AS lo, greatest(lower_limit, upper_limit) AS hi
    FROM parameter_specs
)
