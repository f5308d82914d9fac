WITH missing AS (
    SELECT area_id, unnest(range(2008, 2020))::INTEGER AS year
    FROM (SELECT DISTINCT area_id FROM survey_rows)
    EXCEPT
    SELECT area_id, year
    FROM survey_rows JOIN survey_file_selection USING (path)
    WHERE status = 'selected'
)
SELECT
    area_id,
    year,
    printf('oews_%02d.zip', year - 2000) AS archive_name,
    printf('oesm%02din4', year - 2000) AS folder_name,
    printf('natsector_M%d_dl', year) AS file_stem
FROM missing
