-- uses: scatter_points
SELECT parameter_name, serial,
       count(*) FILTER (zone = 'below') AS n_below,
       count(*) FILTER (zone = 'in') AS n_in,
       count(*) FILTER (zone = 'above') AS n_above
FROM serial_axis LEFT JOIN scatter_points USING (parameter_name, serial)
GROUP BY ALL
