-- uses: grr_summary
SELECT *, row_number() OVER (ORDER BY tolerance_pct DESC NULLS FIRST, parameter_name)::INT AS rank
FROM grr_summary
