-- uses: normalize_fields
SELECT * FROM normalize_fields WHERE serial <> '' AND lower(result) IN ('pass', 'true')
