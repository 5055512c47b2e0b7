-- uses: extract_study_rows, clean_runs, clean_outcomes
WITH extracted AS (
    SELECT study_id, outcome_id, r.test_id, r.serial, r.test_start_time,
           o.parameter_name, o.description, o.value, o.lower_limit, o.upper_limit, o.measured,
           if(d2 > 0 AND isfinite(d2), d2, 1.714) AS divisor, coalesce(force_limits, false) AS forced,
           bool_or(r.tester_name <> '') OVER (PARTITION BY study_id) AS has_tester
    FROM (SELECT study_id, outcome_id FROM extract_study_rows)
    JOIN studies USING (study_id)
    JOIN clean_outcomes o USING (outcome_id)
    JOIN clean_runs r USING (test_id)
    QUALIFY dense_rank() OVER (PARTITION BY study_id, serial ORDER BY test_start_time DESC NULLS LAST, r.test_id DESC)
            <= if(max_runs > 0, max_runs, 3)
), kept AS (
    SELECT * FROM extracted WHERE has_tester AND serial <> '' AND measured AND description <> ''
), stopped AS (
    SELECT study_id FROM kept
    WHERE NOT forced
    GROUP BY study_id, parameter_name
    HAVING count(DISTINCT lower_limit) > 1 OR count(DISTINCT upper_limit) > 1
), units AS (
    SELECT study_id, divisor, parameter_name, serial, count(*) AS n, max(value) - min(value) AS value_range,
           first(lower_limit ORDER BY test_start_time DESC NULLS LAST, outcome_id DESC) AS lo,
           first(upper_limit ORDER BY test_start_time DESC NULLS LAST, outcome_id DESC) AS hi
    FROM kept ANTI JOIN stopped USING (study_id)
    GROUP BY ALL
)
SELECT study_id, parameter_name, sum(n)::BIGINT AS count,
       arg_min(lo, serial) AS lower_limit, arg_min(hi, serial) AS upper_limit,
       avg(value_range) / divisor AS repeatability,
       100 * repeatability / abs(upper_limit - lower_limit) AS tolerance_pct
FROM units
GROUP BY study_id, divisor, parameter_name
