SELECT
    response_id,
    record_no,
    fetched_at,
    TRY_CAST(regexp_extract(element ->> 'Year', '^[0-9]{4}$') AS INTEGER) AS year,
    element ->> 'Industry' AS industry,
    element ->> 'IndustrYDescription' AS label,
    TRY_CAST(regexp_extract(element ->> 'DataValue', '^-?[0-9]+(\.[0-9]+)?$') AS DOUBLE) AS value
FROM data_elements
WHERE source = 'klems'
