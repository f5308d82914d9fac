WITH entries AS (
    SELECT response_id, fetched_at, generate_subscripts(listed, 1) AS place, unnest(listed) AS entry
    FROM (SELECT *, json_extract(results, '$.ParamValue[*]') AS listed FROM stored_answers)
    WHERE source = 'klems'
)
SELECT entry ->> 'Key' AS industry_key, entry ->> 'Desc' AS industry_desc
FROM entries
WHERE industry_key IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY industry_key ORDER BY fetched_at DESC, response_id DESC, place DESC
) = 1
