-- uses: export_file_verdicts
WITH units AS (
    SELECT file_id, parameter_name, lower_number AS lower_limit, upper_number AS upper_limit, serial,
           count(*) AS n, max(value_number) - min(value_number) AS value_range
    FROM export_study_rows
    WHERE is_valid AND file_id IN (SELECT file_id FROM export_file_verdicts WHERE verdict = 'ok')
    GROUP BY ALL
), results AS (
    SELECT file_id, parameter_name, sum(n)::BIGINT AS count, lower_limit, upper_limit,
           avg(value_range) / 1.714 AS repeatability,
           100 * repeatability / nullif(abs(upper_limit - lower_limit), 0) AS tolerance_pct
    FROM units
    GROUP BY file_id, parameter_name, lower_limit, upper_limit
)
SELECT *, row_number() OVER (PARTITION BY file_id ORDER BY tolerance_pct DESC NULLS FIRST, parameter_name)::INT AS rank
FROM results
