-- uses: study_rows
SELECT count(*) AS filtered_rows,
       count(*) FILTER (status = 'ok') AS processed_rows,
       count(*) FILTER (status <> 'ok') AS skipped_rows,
       count(DISTINCT serial) FILTER (test_id <> '') AS unique_serials
FROM study_rows
