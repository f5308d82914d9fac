WITH ties AS (
    SELECT *, count(*) OVER (PARTITION BY vintage, occ_code) AS n_targets FROM codes_by_vintage
),
shares AS (
    SELECT target, year, naics, tot_emp / n_targets AS share, a_mean AS wage
    FROM survey_panel JOIN ties USING (occ_code)
    WHERE tot_emp IS NOT NULL AND a_mean IS NOT NULL AND vintage = CASE
        WHEN year >= 2019 THEN 'oes19'
        WHEN year >= 2017 THEN 'oes18'
        WHEN year >= 2012 THEN 'soc10'
        WHEN year >= 2010 THEN 'oes10'
        ELSE 'soc00'
    END
)
SELECT
    target, year, naics, sum(share) AS tot_emp, sum(share * wage) / nullif(sum(share), 0) AS a_mean
FROM shares
GROUP BY target, year, naics
