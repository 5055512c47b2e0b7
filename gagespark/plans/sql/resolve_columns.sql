-- uses: export_records
WITH wanted AS (
    SELECT file_id, cells, unnest(map_entries(MAP {
        'serial': ['serial_num', 'serial_number', 'serial'],
        'test_id': ['test_id', 'pon.test_id'],
        'test_time': ['test_start_time', 'start_time'],
        'result': ['result', 'pon.result'],
        'tester_name': ['tester_name'],
        'parameter_name': ['parameter_name', 'param_name'],
        'description': ['description', 'desc'],
        'comparator': ['comparator', 'comp'],
        'value': ['param_value_float', 'value'],
        'lower_limit': ['lower_limit', 'lower'],
        'upper_limit': ['upper_limit', 'upper']
    })) AS field
    FROM export_records
    WHERE record_no = 0
)
SELECT file_id, field.key AS logical_name,
       list_filter(field.value, lambda name: list_contains(cells, name))[1] AS header,
       list_position(cells, header) AS column_no
FROM wanted
