-- uses: log_rows
WITH named AS (
    SELECT *, comparator <> 'GELE' AS ignored,
           count(*) OVER (PARTITION BY parameter_name, tester_name, comparator) AS uses
    FROM log_rows
    WHERE passed AND parameter_name <> ''
)
SELECT parameter_name, tester_name, count(*) AS n_rows, count(*) FILTER (ignored) AS n_ignored,
       count(value) FILTER (ignored AND lower_limit <> upper_limit) AS n_two_sided,
       first(comparator ORDER BY uses DESC, comparator) FILTER (ignored) AS top_comparator,
       bool_and(ignored) AS hidden,
       EXISTS (
           FROM named other
           WHERE other.parameter_name = own.parameter_name AND other.tester_name <> own.tester_name
             AND NOT other.ignored
       ) AS gele_elsewhere
FROM named own
GROUP BY parameter_name, tester_name
HAVING bool_or(ignored)
