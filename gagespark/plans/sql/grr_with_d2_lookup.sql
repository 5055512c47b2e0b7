-- uses: readings, listed_units
WITH units AS (
    SELECT study_id, parameter_name, serial, count(*) AS n_trials, max(value) - min(value) AS value_range
    FROM readings JOIN listed_units USING (serial)
    GROUP BY ALL
), designs AS (
    SELECT study_id, parameter_name, count(*) AS n_units, n_trials, avg(value_range) AS mean_range
    FROM units
    WHERE n_trials >= 2
    GROUP BY study_id, parameter_name, n_trials
    QUALIFY row_number() OVER (PARTITION BY study_id, parameter_name ORDER BY count(*) DESC, n_trials DESC) = 1
)
SELECT r.*, d2, if(d2 > 0 AND isfinite(d2), mean_range / d2, NULL) AS repeatability
FROM designs r ASOF LEFT JOIN d2_lookup d ON r.n_trials = d.n_trials AND r.n_units >= d.n_units
