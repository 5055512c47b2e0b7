-- uses: ranked_runs
SELECT * FROM ranked_runs WHERE run_rank <= 3
