-- uses: clean_runs
WITH units AS (
    SELECT count(*) AS runs,
           first(product_code ORDER BY test_start_time NULLS FIRST, test_id) AS product_code,
           first(tester_name ORDER BY test_start_time NULLS FIRST, test_id) AS tester_name,
           first(passed ORDER BY test_start_time NULLS FIRST, test_id) AS passed_first,
           last(passed ORDER BY test_start_time NULLS FIRST, test_id) AS passed_last
    FROM clean_runs
    WHERE serial NOT IN ('', 'CHECK-UNIT')
    GROUP BY serial
)
SELECT product_code, tester_name, count(*) AS n_units, sum(runs)::BIGINT AS n_runs,
       avg(passed_first::INT) AS first_pass_yield, avg(passed_last::INT) AS final_yield
FROM units
GROUP BY ROLLUP (product_code, tester_name)
HAVING count(*) > 0
