SELECT
    response_id,
    record_no,
    element ->> 'Year' AS year,
    element ->> 'Industry' AS industry,
    element ->> 'IndustrYDescription' AS industrydescription,
    element ->> 'DataValue' AS datavalue
FROM data_elements
WHERE source = 'klems'
