-- uses: study_rows
SELECT row_ord, serial, test_id, test_time, tester_name, parameter_name, description,
       value, lower_limit, upper_limit
FROM study_rows
WHERE status = 'ok'
