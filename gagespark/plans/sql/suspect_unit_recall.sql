-- uses: clean_runs
WITH decided AS (
    SELECT *, serial = 'CHECK-UNIT' AS is_check, row_number() OVER (ORDER BY test_start_time, test_id) AS moment,
           if(serial = 'CHECK-UNIT' AND passed, test_start_time, NULL) AS checked_at
    FROM clean_runs
    WHERE serial <> '' AND tester_name <> '' AND test_start_time IS NOT NULL AND (passed OR failed)
), periods AS (
    SELECT *, count(checked_at) OVER earlier AS period, max(checked_at) OVER earlier AS suspect_from,
           min(checked_at) OVER (PARTITION BY tester_name ORDER BY moment DESC) AS suspect_to
    FROM decided
    WINDOW earlier AS (PARTITION BY tester_name ORDER BY moment)
), passes AS (
    SELECT *, arg_min(test_id, moment) FILTER (is_check AND failed) OVER (PARTITION BY tester_name, period) AS failed_check_id
    FROM periods
    QUALIFY passed AND NOT is_check
)
SELECT test_id, serial, tester_name, failed_check_id, suspect_from, suspect_to,
       EXISTS (FROM passes later WHERE later.serial = own.serial AND later.moment > own.moment AND later.failed_check_id IS NULL) AS cleared
FROM passes own
WHERE failed_check_id IS NOT NULL
