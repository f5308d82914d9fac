WITH cells AS (
    SELECT
        row_id,
        number IS NOT NULL OR text SIMILAR TO '[0-9]+\.?[0-9]+' AS looks_numeric,
        CASE
            WHEN number = floor(number) THEN TRY_CAST(number AS BIGINT)
            WHEN number IS NULL AND text SIMILAR TO '[0-9]{2,}' THEN TRY_CAST(text AS BIGINT)
        END AS a_median
    FROM (SELECT row_id, a_median.* FROM survey_rows)
)
SELECT row_id, a_median, (looks_numeric AND a_median IS NULL) IS TRUE AS is_bad FROM cells
