-- uses: clean_runs, clean_outcomes
WITH checks AS (
    SELECT reading_id, measured_at, param_value_float AS value,
           regexp_replace(coalesce(COLUMNS(['tester_name', 'parameter_name']), ''),
                          '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')
    FROM monitor_readings
    WHERE measured_at IS NOT NULL AND isfinite(param_value_float)
), series AS (
    SELECT tester_name, parameter_name, list(value ORDER BY value) AS v,
           v[(len(v) + 1) // 2] / 2 + v[len(v) // 2 + 1] / 2 AS usual
    FROM checks
    WHERE tester_name <> '' AND parameter_name <> ''
    GROUP BY tester_name, parameter_name
), recent AS (
    SELECT *, list_sort(list(value) OVER (
               PARTITION BY tester_name, parameter_name ORDER BY measured_at, reading_id ROWS 8 PRECEDING
           )) AS r
    FROM checks
    QUALIFY reading_id = max(reading_id) OVER (PARTITION BY tester_name, parameter_name, measured_at)
), offsets AS (
    SELECT tester_name, parameter_name, measured_at, reading_id,
           r[(len(r) + 1) // 2] / 2 + r[len(r) // 2 + 1] / 2 - usual AS tester_offset
    FROM recent JOIN series USING (tester_name, parameter_name)
), measurements AS (
    SELECT * FROM clean_outcomes JOIN clean_runs USING (test_id) WHERE measured
)
SELECT outcome_id, test_id, serial, m.tester_name, m.parameter_name, value, reading_id, tester_offset,
       coalesce(value - tester_offset, value) AS corrected,
       CASE WHEN (value BETWEEN lo AND hi) = (corrected BETWEEN lo AND hi) THEN 'same'
            WHEN corrected BETWEEN lo AND hi THEN 'now_in'
            ELSE 'now_out' END AS verdict_change
FROM measurements m
ASOF LEFT JOIN offsets o
    ON m.tester_name = o.tester_name AND m.parameter_name = o.parameter_name AND m.test_start_time >= o.measured_at
