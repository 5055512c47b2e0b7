-- uses: readings
WITH residuals AS (
    SELECT test_id, parameter_name, level - avg(level) OVER cell AS residual
    FROM (SELECT parameter_name, serial, tester_name, test_id, max(value) AS level FROM readings GROUP BY ALL)
    WINDOW cell AS (PARTITION BY parameter_name, serial, tester_name)
    QUALIFY min(level) OVER cell < max(level) OVER cell
)
SELECT a.parameter_name AS parameter_a, b.parameter_name AS parameter_b, count(*) AS n_runs,
       if(min(a.residual) < max(a.residual) AND min(b.residual) < max(b.residual), corr(a.residual, b.residual), NULL)
           AS correlation
FROM residuals a JOIN residuals b USING (test_id)
WHERE a.parameter_name < b.parameter_name
GROUP BY ALL
HAVING count(*) >= 20
