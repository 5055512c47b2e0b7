-- uses: passing_rows
SELECT serial, test_id, max(test_time) AS run_time FROM passing_rows GROUP BY ALL
