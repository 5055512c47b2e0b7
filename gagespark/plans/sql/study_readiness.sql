-- uses: listed_units, clean_runs
WITH units AS (
    SELECT serial, count(*) FILTER (passed) AS passes FROM clean_runs GROUP BY ALL
), testers AS (
    SELECT study_id, count(DISTINCT tester_name) AS n
    FROM listed_units JOIN clean_runs USING (serial)
    WHERE passed AND tester_name <> ''
    GROUP BY ALL
)
SELECT study_id, runs_needed, count(serial) AS n_listed, count(serial) FILTER (passes IS NULL) AS n_unknown,
       count(*) FILTER (passes < runs_needed) AS n_short, count(*) FILTER (passes >= runs_needed) AS n_ready,
       coalesce(any_value(n), 0) AS n_testers, n_listed > 0 AND n_ready = n_listed AND n_testers = 1 AS ready
FROM (SELECT study_id, if(max_runs > 0, max_runs, 3) AS runs_needed FROM studies)
LEFT JOIN listed_units USING (study_id)
LEFT JOIN units USING (serial)
LEFT JOIN testers USING (study_id)
GROUP BY study_id, runs_needed
