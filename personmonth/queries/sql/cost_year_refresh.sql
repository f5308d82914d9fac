SELECT
    *,
    year IN (
        SELECT year FROM survey_clean_rows WHERE released_at >= TIMESTAMPTZ '2018-05-01 00:00:00+00'
    ) AS refreshed
FROM all_occupation_costs
