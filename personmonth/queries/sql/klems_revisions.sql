WITH figures AS (
    SELECT
        year, industry, label,
        count(DISTINCT response_id) AS n_responses,
        list(value ORDER BY fetched_at, response_id, record_no) AS delivered
    FROM klems_records
    WHERE year IS NOT NULL AND industry IS NOT NULL AND label IS NOT NULL AND value IS NOT NULL
    GROUP BY year, industry, label
)
SELECT * EXCLUDE (delivered), delivered[1] AS first_value, delivered[-1] AS last_value
FROM figures
WHERE n_responses >= 2 AND delivered[1] <> delivered[-1]
