-- uses: studies_from_files
WITH newest AS (
    SELECT tester_name, file_id, exported_at
    FROM export_file_verdicts JOIN export_files USING (file_id)
    WHERE verdict = 'ok'
    QUALIFY row_number() OVER (PARTITION BY tester_name ORDER BY exported_at DESC, file_id DESC) = 1
)
SELECT * EXCLUDE rank FROM newest JOIN studies_from_files USING (file_id)
