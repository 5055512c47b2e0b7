-- uses: retained_rows
SELECT DISTINCT parameter_name, serial, dense_rank() OVER (PARTITION BY parameter_name ORDER BY serial) - 1 AS x_pos
FROM retained_rows
WHERE parameter_name <> ''
