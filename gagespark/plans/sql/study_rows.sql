-- The retained rows with all that is known of them.
-- uses: log_rows, latest_runs
SELECT * FROM log_rows SEMI JOIN latest_runs USING (serial, test_id) WHERE passed
