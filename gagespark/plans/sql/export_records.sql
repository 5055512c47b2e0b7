-- The records of the well-formed files as lists of cells. The header is record 0.
WITH files AS (
    SELECT file_id, replace(content, chr(13) || chr(10), chr(10)) AS text FROM export_files
), lines AS (
    SELECT file_id, regexp_extract_all(text, '(?:[^"\n]|"[^"]*")+') AS records
    FROM files
    WHERE regexp_full_match(text || ',', '(?:(?:(?:"[^"]*")+|[^",\n]*)[,\n])*')
), records AS (
    SELECT file_id, generate_subscripts(records, 1) - 1 AS record_no,
           list_transform(
               regexp_extract_all(unnest(records) || ',', '(?:(?:"[^"]*")+|[^",]*),'),
               lambda cell: if(cell LIKE '"%', replace(cell[2:-3], '""', '"'), cell[1:-2])
           ) AS cells
    FROM lines
)
SELECT * FROM records
QUALIFY min(len(cells)) OVER (PARTITION BY file_id) = max(len(cells)) OVER (PARTITION BY file_id)
