-- uses: readings, listed_units
WITH cells AS (
    SELECT study_id, parameter_name, serial, tester_name, count(*) AS n, avg(value) AS mean, var_samp(value) AS spread
    FROM readings JOIN listed_units USING (serial)
    WHERE tester_name <> ''
    GROUP BY ALL
    HAVING count(*) > 1
), crossed AS (
    SELECT * FROM cells
    QUALIFY count(*) OVER (PARTITION BY study_id, parameter_name, serial)
            = count(DISTINCT tester_name) OVER (PARTITION BY study_id, parameter_name)
), means AS (
    SELECT *, avg(mean) OVER unit AS unit_mean, avg(mean) OVER tester AS tester_mean,
           avg(mean) OVER study AS grand_mean,
           tester_name = min(tester_name) OVER study AS on_first_tester,
           serial = min(serial) OVER study AS of_first_unit
    FROM crossed
    WINDOW study AS (PARTITION BY study_id, parameter_name),
           unit AS (PARTITION BY study_id, parameter_name, serial),
           tester AS (PARTITION BY study_id, parameter_name, tester_name)
), squares AS (
    SELECT study_id, parameter_name, count(DISTINCT tester_name) AS n_testers, count(DISTINCT serial) AS n_units,
           sum((n - 1) * spread) / sum(n - 1) AS var_repeat, avg(1 / n) AS inverse_size,
           sum((mean - unit_mean - tester_mean + grand_mean) ** 2) / ((n_units - 1) * (n_testers - 1)) AS interaction,
           var_samp(tester_mean) FILTER (of_first_unit) AS of_testers,
           var_samp(unit_mean) FILTER (on_first_tester) AS of_units
    FROM means
    GROUP BY study_id, parameter_name
)
SELECT study_id, parameter_name, n_testers, n_units, var_repeat,
       greatest(0, interaction - var_repeat * inverse_size) AS var_interaction,
       greatest(0, of_testers - interaction / n_units) AS var_tester,
       greatest(0, of_units - interaction / n_testers) AS var_unit
FROM squares
WHERE n_testers >= 2 AND n_units >= 2
