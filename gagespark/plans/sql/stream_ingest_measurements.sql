-- uses: log_rows
SELECT loaded_at::DATE AS load_date,
       CASE WHEN serial = '' THEN 'no_serial' WHEN NOT passed THEN 'not_passing' ELSE status END AS status,
       count(*) AS n_rows
FROM log_rows
GROUP BY 1, 2
