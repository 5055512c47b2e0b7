-- uses: grr_summary
SELECT * EXCLUDE (reproducibility, total_grr) FROM grr_summary
