-- uses: passing_rows, latest_runs
SELECT * FROM passing_rows SEMI JOIN latest_runs USING (serial, test_id)
