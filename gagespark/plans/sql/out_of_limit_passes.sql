-- uses: readings
SELECT outcome_id, test_id, serial, tester_name, parameter_name, value, if(value < lo, 'below', 'above') AS side,
       100 * if(value < lo, lo - value, value - hi) / nullif(hi - lo, 0) AS excess_pct
FROM readings
WHERE value < lo OR value > hi
