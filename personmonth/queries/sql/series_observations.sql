WITH series AS (
    SELECT response_id, fetched_at, generate_subscripts(listed, 1) AS series_no, unnest(listed) AS s
    FROM (SELECT *, json_extract(document, '$.Results.series[*]') AS listed FROM stored_answers)
    WHERE source = 'series'
),
points AS (
    SELECT
        response_id, fetched_at, series_no, s ->> 'seriesID' AS series_id,
        generate_subscripts(listed, 1) AS observation_no, unnest(listed) AS point
    FROM (SELECT *, json_extract(s, '$.data[*]') AS listed FROM series)
)
SELECT
    response_id,
    series_no::INTEGER AS series_no,
    observation_no::INTEGER AS observation_no,
    fetched_at,
    series_id,
    TRY_CAST(regexp_extract(point ->> 'year', '^[0-9]{4}$') AS INTEGER) AS year,
    point ->> 'period' AS period,
    TRY_CAST(regexp_extract(point ->> 'value', '^-?[0-9]+(\.[0-9]+)?$') AS DOUBLE) AS value
FROM points
