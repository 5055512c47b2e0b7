-- The distinct trimmed serials of each study.
SELECT DISTINCT study_id, regexp_replace(serial_num, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS serial
FROM study_units
WHERE serial <> ''
