-- uses: study_rows
SELECT parameter_name, serial, count(*) AS n, min(value) AS min_value, max(value) AS max_value,
       max(value) - min(value) AS value_range, max(loaded_at) AS last_loaded_at
FROM study_rows
WHERE status = 'ok'
GROUP BY ALL
