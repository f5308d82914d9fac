WITH counts AS (
    SELECT 'klems' AS source, response_id, count(*) AS n FROM klems_records GROUP BY response_id
    UNION ALL
    SELECT 'use', response_id, count(*) FROM use_records GROUP BY response_id
    UNION ALL
    SELECT 'series', response_id, count(*) FROM series_observations GROUP BY response_id
)
SELECT
    source,
    response_id,
    CASE
        WHEN status IS DISTINCT FROM 200 THEN 'failed_call'
        WHEN document IS NULL THEN 'bad_json'
        WHEN n > 0 THEN 'ok'
        WHEN json_type(results, '$.ParamValue') = 'ARRAY' THEN 'code_list'
        ELSE 'no_data'
    END AS outcome,
    coalesce(n, 0) AS n_records
FROM stored_answers LEFT JOIN counts USING (source, response_id)
