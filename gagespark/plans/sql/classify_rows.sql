-- uses: study_rows
SELECT row_ord, serial, parameter_name, value, lower_limit, upper_limit, status FROM study_rows
