-- uses: study_rows
SELECT row_ord, value_raw, lower_raw, upper_raw, value, lower_limit, upper_limit FROM study_rows
