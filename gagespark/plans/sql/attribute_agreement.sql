-- uses: clean_runs, clean_outcomes
WITH verdicts AS (
    SELECT test_id, serial, tester_name, parameter_name, NOT bool_and(CASE
               WHEN comparator = 'GELE' AND isfinite(lower_limit) AND isfinite(upper_limit) THEN value BETWEEN lo AND hi
               WHEN comparator = 'GTLT' AND isfinite(lower_limit) AND isfinite(upper_limit) THEN lo < value AND value < hi
               WHEN comparator = 'GE' AND isfinite(lower_limit) THEN value >= lower_limit
               WHEN comparator = 'LE' AND isfinite(upper_limit) THEN value <= upper_limit END) AS rejected
    FROM clean_runs JOIN clean_outcomes USING (test_id)
    WHERE serial NOT IN ('', 'CHECK-UNIT') AND tester_name <> '' AND parameter_name <> '' AND isfinite(value)
    GROUP BY ALL
), pairs AS (
    SELECT parameter_name, serial, if(a.tester_name = b.tester_name, 'within', 'between') AS scope,
           a.rejected::INT + b.rejected::INT AS rejections
    FROM verdicts a JOIN verdicts b USING (parameter_name, serial)
    WHERE a.test_id < b.test_id AND a.rejected IS NOT NULL AND b.rejected IS NOT NULL
)
SELECT parameter_name, scope, count(DISTINCT serial) AS n_units, count(*) AS n_pairs,
       count(*) FILTER (rejections <> 1) AS n_agreed, avg(rejections) / 2 AS reject_share,
       1 - (1 - n_agreed / n_pairs) / nullif(2 * reject_share * (1 - reject_share), 0) AS kappa
FROM pairs
GROUP BY parameter_name, scope
