-- uses: readings
WITH levels AS (
    SELECT parameter_name, serial, tester_name, avg(value) AS level
    FROM readings
    WHERE serial <> 'CHECK-UNIT' AND tester_name <> ''
    GROUP BY ALL
)
SELECT parameter_name, a.tester_name AS tester_a, b.tester_name AS tester_b, count(*) AS n_units,
       avg(a.level - b.level) AS bias, stddev_samp(a.level - b.level) AS std_diff
FROM levels a JOIN levels b USING (parameter_name, serial)
WHERE a.tester_name < b.tester_name
GROUP BY ALL
HAVING count(*) >= 2
