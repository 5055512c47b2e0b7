-- uses: export_records
SELECT file_id, body.record_no, generate_subscripts(body.cells, 1)::INT AS column_no,
       unnest(head.cells) AS header, unnest(body.cells) AS cell
FROM export_records body JOIN export_records head USING (file_id)
WHERE head.record_no = 0 AND body.record_no > 0
