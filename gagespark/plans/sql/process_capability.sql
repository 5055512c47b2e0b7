-- uses: readings
WITH newest AS (
    SELECT parameter_name, lo, hi, value
    FROM readings
    WHERE serial <> 'CHECK-UNIT' AND lo < hi
    QUALIFY row_number() OVER (
        PARTITION BY parameter_name, lo, hi, serial ORDER BY test_start_time DESC NULLS LAST, outcome_id DESC
    ) = 1
)
SELECT parameter_name, lo AS lower_limit, hi AS upper_limit, count(*) AS n_units,
       avg(value) AS mean_value, stddev_samp(value) AS std_dev,
       if(min(value) < max(value), (hi - lo) / (6 * std_dev), NULL) AS pp,
       if(min(value) < max(value), least(hi - mean_value, mean_value - lo) / (3 * std_dev), NULL) AS ppk
FROM newest
GROUP BY parameter_name, lo, hi
