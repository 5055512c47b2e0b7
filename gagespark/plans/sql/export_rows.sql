-- The records of the files that can be bound, as trimmed fields with their numbers.
-- uses: scan_csv, resolve_columns
WITH fields AS (
    SELECT file_id, record_no, map_from_entries(list(
               (logical_name, regexp_replace(cell, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'))
           )) AS field
    FROM scan_csv JOIN resolve_columns USING (file_id, column_no)
    GROUP BY ALL
    HAVING count(*) = 11
), named AS (
    SELECT file_id, record_no, field['serial'] AS serial, field['test_id'] AS test_id,
           field['test_time'] AS test_time, field['result'] AS result, field['tester_name'] AS tester_name,
           field['parameter_name'] AS parameter_name, field['description'] AS description,
           field['comparator'] AS comparator, field['value'] AS value_raw,
           field['lower_limit'] AS lower_raw, field['upper_limit'] AS upper_raw
    FROM fields
)
SELECT *,
       TRY_CAST(regexp_extract(COLUMNS('(.+)_raw$'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') AS DOUBLE)
           AS '\1_number'
FROM named
