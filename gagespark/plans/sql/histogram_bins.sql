-- uses: limit_windows
WITH grids AS (
    SELECT *, TRY_CAST(ceil((y_max - y_min) / ((upper_limit - lower_limit) * 5e-2)) AS INT) AS n
    FROM limit_windows
    WHERE lower_limit < upper_limit
)
SELECT parameter_name, bin::INT AS bin,
       bin * ((y_max - y_min) / n) + y_min AS bin_lo,
       if(bin = n - 1, y_max, (bin + 1) * ((y_max - y_min) / n) + y_min) AS bin_hi
FROM (SELECT *, unnest(range(n)) AS bin FROM grids)
