SELECT row_code AS code FROM use_records WHERE row_code IS NOT NULL
UNION
SELECT col_code FROM use_records WHERE col_code IS NOT NULL
