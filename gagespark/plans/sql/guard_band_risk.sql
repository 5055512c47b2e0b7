-- uses: valid_measurements
WITH ordered AS (
    SELECT parameter_name, least(lower_limit, upper_limit) AS lo, greatest(lower_limit, upper_limit) AS hi,
           serial, value
    FROM valid_measurements
    WHERE lower_limit <> upper_limit
), guards AS (
    SELECT parameter_name, lo, hi, avg(value_range) / 1.714 AS repeatability,
           lo + 3 * repeatability AS guarded_lower, hi - 3 * repeatability AS guarded_upper
    FROM (SELECT parameter_name, lo, hi, serial, max(value) - min(value) AS value_range FROM ordered GROUP BY ALL)
    GROUP BY parameter_name, lo, hi
), judged AS (
    SELECT *, value BETWEEN lo AND hi AS inside, inside AND (value < guarded_lower OR value > guarded_upper) AS at_risk
    FROM ordered JOIN guards USING (parameter_name, lo, hi)
)
SELECT parameter_name, lo AS lower_limit, hi AS upper_limit, count(*) AS count, repeatability,
       guarded_lower, guarded_upper, count(*) FILTER (at_risk) AS n_at_risk,
       count(DISTINCT serial) FILTER (at_risk) AS units_at_risk, count(*) FILTER (NOT inside) AS n_outside
FROM judged
GROUP BY parameter_name, lo, hi, repeatability, guarded_lower, guarded_upper
