-- uses: readings
WITH newest AS (
    SELECT *, date_trunc('month', test_start_time)::DATE AS month
    FROM readings
    WHERE tester_name <> '' AND test_start_time IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY tester_name, parameter_name, month, serial ORDER BY test_start_time DESC, outcome_id DESC
    ) <= 3
), units AS (
    SELECT tester_name, parameter_name, month, serial, max(value) - min(value) AS value_range
    FROM newest
    GROUP BY ALL
    HAVING count(*) >= 2
), trend AS (
    SELECT tester_name, parameter_name, month, count(*) AS n_units, avg(value_range) / 1.714 AS repeatability
    FROM units
    GROUP BY ALL
)
SELECT this.*, last.repeatability AS previous, this.repeatability / nullif(last.repeatability, 0) AS ratio
FROM trend this
LEFT JOIN trend last
       ON last.tester_name = this.tester_name AND last.parameter_name = this.parameter_name
      AND last.month + INTERVAL 1 MONTH = this.month
