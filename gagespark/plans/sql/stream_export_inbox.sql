-- uses: studies_from_files
SELECT file_id, verdict, count(parameter_name) AS n_parameters, coalesce(sum(count), 0)::BIGINT AS n_measurements,
       max(tolerance_pct) AS worst_tolerance_pct
FROM export_file_verdicts LEFT JOIN studies_from_files USING (file_id)
GROUP BY ALL
