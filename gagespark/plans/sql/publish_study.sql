-- uses: run_study, chart_catalog, scatter_points, histogram
WITH counts (table_name, n_rows) AS (
    SELECT 'raw', count(*) FROM raw_measurements
    UNION ALL SELECT 'filtered', count(*) FROM study_rows
    UNION ALL SELECT 'summary', count(*) FROM run_study
    UNION ALL SELECT 'chart_catalog', count(*) FROM chart_catalog
    UNION ALL SELECT 'scatter_points', count(*) FROM scatter_points
    UNION ALL SELECT 'histogram', count(*) FROM histogram
)
SELECT (SELECT 'grr_summary_' || regexp_replace(tester_name, '[^A-Za-z0-9_-]', '_', 'g') FROM resolve_tester)
           AS folder, *
FROM counts
WHERE EXISTS (FROM run_study)
