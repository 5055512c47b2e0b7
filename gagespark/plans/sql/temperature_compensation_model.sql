-- uses: readings
WITH temperatures AS (
    SELECT test_id, max(value) AS temperature
    FROM clean_outcomes
    WHERE parameter_name = 'ambient_temp' AND isfinite(value)
    GROUP BY ALL
), centred AS (
    SELECT parameter_name, temperature - avg(temperature) OVER cell AS x, value - avg(value) OVER cell AS y
    FROM readings JOIN temperatures USING (test_id)
    WINDOW cell AS (PARTITION BY parameter_name, serial, tester_name)
    QUALIFY min(temperature) OVER cell < max(temperature) OVER cell
), slopes AS (
    SELECT parameter_name, count(*) AS n_readings, sum(x * y) / sum(x * x) AS slope FROM centred GROUP BY ALL
)
SELECT parameter_name, n_readings, slope, sqrt(avg(y * y)) AS rms_before, sqrt(avg((y - slope * x) ** 2)) AS rms_after
FROM centred JOIN slopes USING (parameter_name)
WHERE n_readings >= 20
GROUP BY parameter_name, n_readings, slope
