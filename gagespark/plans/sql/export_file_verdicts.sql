-- uses: export_study_rows
WITH sizes AS (
    SELECT file_id, max(record_no) AS n_records FROM export_records GROUP BY ALL
    UNION ALL
    SELECT file_id, 0 FROM export_files WHERE regexp_full_match(coalesce(content, ''), '(\r?\n)*')
), testers AS (
    SELECT file_id, true AS is_bound, arg_min(tester_name, record_no) FILTER (tester_name <> '') AS tester_name
    FROM export_rows
    GROUP BY file_id
), counts AS (
    SELECT file_id, count(*) AS retained, count(*) FILTER (is_valid) AS valid_rows,
           count(DISTINCT (parameter_name, lower_number, upper_number)) FILTER (is_valid)
               > count(DISTINCT parameter_name) FILTER (is_valid) AS limits_differ
    FROM export_study_rows
    GROUP BY file_id
)
SELECT file_id,
       CASE WHEN n_records IS NULL THEN 'malformed'
            WHEN n_records = 0 THEN 'no_rows'
            WHEN is_bound IS NULL THEN 'missing_column'
            WHEN limits_differ THEN 'inconsistent_limits'
            WHEN coalesce(valid_rows, 0) = 0 THEN 'no_valid_rows'
            WHEN tester_name IS NULL THEN 'no_tester'
            ELSE 'ok' END AS verdict,
       n_records,
       if(is_bound, coalesce(retained, 0), NULL) AS n_retained,
       if(is_bound, coalesce(valid_rows, 0), NULL) AS n_valid,
       tester_name
FROM export_files
LEFT JOIN sizes USING (file_id)
LEFT JOIN testers USING (file_id)
LEFT JOIN counts USING (file_id)
