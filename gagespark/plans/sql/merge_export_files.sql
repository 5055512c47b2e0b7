-- uses: export_rows
SELECT serial, test_id, parameter_name, description, test_time, result, tester_name, comparator,
       value_raw, lower_raw, upper_raw, file_id
FROM export_rows JOIN export_files USING (file_id)
WHERE serial <> '' AND test_id <> '' AND parameter_name <> ''
QUALIFY row_number() OVER (
    PARTITION BY serial, test_id, parameter_name, description ORDER BY exported_at DESC, file_id DESC, record_no DESC
) = 1
