-- uses: repeatability
WITH first_rows AS (
    SELECT parameter_name, count(*) OVER (PARTITION BY parameter_name) AS count, lower_limit, upper_limit
    FROM valid_measurements
    QUALIFY row_number() OVER (PARTITION BY parameter_name ORDER BY serial, test_time DESC, row_ord DESC) = 1
)
SELECT first_rows.*, r.repeatability, 0::DOUBLE AS reproducibility, r.repeatability AS total_grr,
       100 * r.repeatability / nullif(abs(upper_limit - lower_limit), 0) AS tolerance_pct
FROM first_rows JOIN repeatability r USING (parameter_name)
