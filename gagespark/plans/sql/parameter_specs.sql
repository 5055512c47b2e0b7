-- uses: study_rows
WITH numbered AS (
    SELECT *, lower_limit IS NOT NULL AND upper_limit IS NOT NULL AS has_limits,
           row_number() OVER (ORDER BY serial, test_time DESC, row_ord DESC) AS place
    FROM study_rows
    WHERE parameter_name <> ''
)
SELECT parameter_name,
       coalesce(arg_min(description, place) FILTER (description <> ''), '') AS description,
       arg_min(lower_limit, place) FILTER (has_limits) AS lower_limit,
       arg_min(upper_limit, place) FILTER (has_limits) AS upper_limit
FROM numbered
GROUP BY parameter_name
