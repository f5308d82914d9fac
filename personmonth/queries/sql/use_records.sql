SELECT
    response_id,
    record_no,
    fetched_at,
    TRY_CAST(regexp_extract(element ->> 'Year', '^[0-9]{4}$') AS INTEGER) AS year,
    element ->> 'RowCode' AS row_code,
    element ->> 'RowDescr' AS label,
    element ->> 'ColCode' AS col_code,
    TRY_CAST(regexp_extract(element ->> 'DataValue', '^-?[0-9]+$') AS BIGINT) AS value
FROM data_elements
WHERE source = 'use'
