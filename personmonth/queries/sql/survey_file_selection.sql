WITH files AS (
    SELECT
        path,
        string_split(path, '/')[-1] AS base,
        [f[5:6] FOR f IN string_split(path, '/')[:-2] IF f SIMILAR TO 'oesm[0-9]{2}in4'] AS years,
        count(DISTINCT row_id) AS n_rows
    FROM survey_rows
    GROUP BY path
)
SELECT
    path,
    CASE
        WHEN len(years) = 0 THEN 'other_folder'
        WHEN len([y FOR y IN years IF contains(base, 'natsector_M20' || y || '_dl')]) = 0
            THEN 'other_file'
        WHEN contains(base, '$') THEN 'lock_file'
        ELSE 'selected'
    END AS status,
    TRY_CAST(regexp_extract(base, '[0-9]{4}') AS INTEGER) AS year,
    n_rows
FROM files
