-- uses: latest_runs
SELECT * FROM latest_runs
