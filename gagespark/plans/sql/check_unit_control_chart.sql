-- uses: readings
WITH charted AS (
    SELECT *, abs(value - lag(value) OVER in_time) AS moving_range,
           count(*) OVER recent >= 5 AND min(value) OVER recent < max(value) OVER recent AS has_baseline,
           avg(value) OVER recent AS mean, stddev_samp(value) OVER recent AS sd
    FROM readings
    WHERE serial = 'CHECK-UNIT' AND tester_name <> '' AND test_start_time IS NOT NULL
    WINDOW in_time AS (PARTITION BY tester_name, parameter_name ORDER BY test_start_time, outcome_id),
           recent AS (PARTITION BY tester_name, parameter_name ORDER BY test_start_time, outcome_id
                      ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
)
SELECT outcome_id, tester_name, parameter_name, test_start_time, value, moving_range,
       if(has_baseline, mean, NULL) AS baseline_mean, if(has_baseline, sd, NULL) AS baseline_sd,
       abs(value - baseline_mean) > 3 * baseline_sd AS alarm
FROM charted
