-- uses: readings, listed_units
WITH newest AS (
    SELECT * FROM readings JOIN listed_units USING (serial)
    WHERE tester_name <> ''
    QUALIFY row_number() OVER (
        PARTITION BY study_id, parameter_name, serial, tester_name
        ORDER BY test_start_time DESC NULLS LAST, outcome_id DESC
    ) <= 3
), cells AS (
    SELECT study_id, parameter_name, serial, tester_name,
           count(*) AS n, avg(value) AS mean, max(value) - min(value) AS value_range
    FROM newest
    GROUP BY ALL
    HAVING count(*) > 1
), crossed AS (
    SELECT * FROM cells
    QUALIFY count(*) OVER (PARTITION BY study_id, parameter_name, serial)
            = count(DISTINCT tester_name) OVER (PARTITION BY study_id, parameter_name)
), results AS (
    SELECT study_id, parameter_name, count(DISTINCT tester_name) AS n_testers, count(DISTINCT serial) AS n_units,
           avg(value_range) / 1.714 AS repeatability, sum(n) AS n_readings, max(tester_mean) - min(tester_mean) AS gap
    FROM (SELECT *, avg(mean) OVER (PARTITION BY study_id, parameter_name, tester_name) AS tester_mean FROM crossed)
    GROUP BY ALL
)
SELECT study_id, parameter_name, n_testers, r.n_units, repeatability,
       CASE WHEN n_testers = 1 THEN 0
            WHEN d2 > 0 THEN sqrt(greatest(0, (gap / d2) ** 2 - repeatability ** 2 / (n_readings / n_testers)))
       END AS reproducibility,
       sqrt(repeatability ** 2 + reproducibility ** 2) AS total_grr
FROM results r LEFT JOIN d2_lookup d ON d.n_units = 1 AND d.n_trials = n_testers
