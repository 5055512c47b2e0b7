-- uses: clean_runs, clean_outcomes
WITH taken AS (
    SELECT test_id, serial, product_code, count(*) OVER (PARTITION BY product_code) AS n_runs
    FROM clean_runs
    WHERE passed AND serial <> '' AND product_code <> ''
), present AS (
    SELECT DISTINCT test_id, parameter_name FROM clean_outcomes WHERE parameter_name <> ''
), expected AS (
    SELECT product_code, parameter_name, count(*) / n_runs AS coverage
    FROM taken JOIN present USING (test_id)
    GROUP BY product_code, parameter_name, n_runs
    HAVING 10 * count(*) >= 9 * n_runs
)
SELECT test_id, parameter_name, serial, product_code, coverage
FROM taken JOIN expected USING (product_code) ANTI JOIN present USING (test_id, parameter_name)
