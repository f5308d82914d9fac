-- The elements of the Data array of each answer of the industry service.
SELECT
    source,
    response_id,
    generate_subscripts(elements, 1)::INTEGER AS record_no,
    fetched_at,
    unnest(elements) AS element
FROM (SELECT *, json_extract(results, '$.Data[*]') AS elements FROM stored_answers)
