-- Each run once, with trimmed text.
SELECT *, lower(result) IN ('pass', 'true') AS passed, lower(result) IN ('fail', 'false') AS failed
FROM (
    SELECT DISTINCT test_id, test_start_time, loaded_at,
           regexp_replace(coalesce(COLUMNS(['serial', 'result', 'tester_name', 'product_code']), ''),
                          '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')
    FROM (SELECT *, serial_num AS serial FROM test_runs)
)
