-- uses: join_runs_outcomes
SELECT * FROM join_runs_outcomes
WHERE serial_num IN (SELECT serial_num FROM study_units)
  AND result = 'pass' AND comparator = 'GELE' AND lower_limit <> upper_limit
