-- uses: normalize_fields
WITH named AS (SELECT row_ord, tester_name AS name FROM normalize_fields WHERE tester_name <> '')
SELECT tester_name,
       (SELECT arg_min(name, row_ord) FROM named WHERE name <> tester_name) AS conflicting_name,
       EXISTS (FROM named WHERE name <> tester_name) AS inconsistent
FROM (SELECT arg_min(name, row_ord) AS tester_name FROM named)
