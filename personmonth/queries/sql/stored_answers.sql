-- Each answer of the three services once, with its document and the industry service's results.
WITH answers AS (
    SELECT 'klems' AS source, * FROM klems_responses
    UNION
    SELECT 'use', * FROM use_responses
    UNION
    SELECT 'series', * FROM series_responses
),
documents AS (
    SELECT
        *,
        -- json_valid lets NaN, infinity and trailing commas pass, which JSON does not allow.
        regexp_matches(regexp_replace(body, '"([^"\\]|\\.)*"', '0', 'g'), '(?i)nan|inf|,\s*[]}]')
            AS lax,
        CASE WHEN status = 200 AND json_valid(body) AND NOT lax THEN body END::JSON AS document
    FROM answers
)
SELECT
    source, response_id, fetched_at, status, document,
    CASE json_type(document, '$.BEAAPI.Results')
        WHEN 'ARRAY' THEN json_extract(document, '$.BEAAPI.Results[0]')
        ELSE json_extract(document, '$.BEAAPI.Results')
    END AS results
FROM documents
