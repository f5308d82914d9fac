-- Each row of a selected file once, with its cleaned measures and the reason to reject it, if any.
WITH selected AS (
    SELECT DISTINCT r.*, f.year
    FROM survey_rows r JOIN survey_file_selection f USING (path)
    WHERE f.status = 'selected'
),
cleaned AS (
    SELECT
        * EXCLUDE (tot_emp, a_mean),
        [
            {
                'value': CASE
                    WHEN c.number IS NOT NULL THEN TRY_CAST(c.number AS BIGINT)
                    WHEN c.text SIMILAR TO '[0-9]{2,}' THEN TRY_CAST(c.text AS BIGINT)
                END,
                'bad': CASE
                    WHEN c.number IS NOT NULL
                        THEN c.number <> floor(c.number) OR TRY_CAST(c.number AS BIGINT) IS NULL
                    WHEN c.text SIMILAR TO '[0-9]{2,}' THEN TRY_CAST(c.text AS BIGINT) IS NULL
                    ELSE c.text SIMILAR TO '[0-9]+\.[0-9]+'
                END
            }
            FOR c IN [tot_emp, a_mean]
        ] AS measures
    FROM selected
)
SELECT
    * EXCLUDE (measures),
    measures[1].value AS tot_emp,
    measures[2].value AS a_mean,
    CASE
        WHEN occ_code IS NULL THEN 'null_occ_code'
        WHEN occ_title IS NULL THEN 'null_occ_title'
        WHEN naics IS NULL THEN 'null_naics'
        WHEN measures[1].bad THEN 'bad_tot_emp'
        WHEN measures[2].bad THEN 'bad_a_mean'
    END AS reason
FROM cleaned
