-- The measured outcomes of the passing runs.
-- uses: clean_runs, clean_outcomes
SELECT outcome_id, test_id, serial, tester_name, product_code, test_start_time,
       parameter_name, description, value, lower_limit, upper_limit, lo, hi
FROM clean_outcomes JOIN clean_runs USING (test_id)
WHERE measured AND passed AND serial <> ''
