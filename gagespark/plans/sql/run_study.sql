-- uses: rank_parameters, resolve_tester
SELECT * FROM rank_parameters WHERE (SELECT tester_name FROM resolve_tester) IS NOT NULL
