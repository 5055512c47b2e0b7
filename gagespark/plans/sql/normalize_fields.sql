-- The log's eleven fields without white space at either end; null is empty.
SELECT row_ord,
       regexp_replace(coalesce(COLUMNS(* EXCLUDE row_ord), ''), '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')
FROM (
    SELECT row_ord, serial_num AS serial, test_id, test_start_time AS test_time, result, tester_name,
           parameter_name, description, comparator,
           param_value_float AS value_raw, lower_limit AS lower_raw, upper_limit AS upper_raw
    FROM raw_measurements
)
