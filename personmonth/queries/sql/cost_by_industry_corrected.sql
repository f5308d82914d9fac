WITH ranges (industry_key, sector) AS (
    VALUES ('31MF', '31-33'), ('44RS', '44-45'), ('48TX', '48-49')
),
codes AS (
    SELECT
        regexp_extract(industry_key, '[0-9]+-?[0-9]+') AS naics,
        replace(industry_desc, ' (A,Q)', '') AS industry
    FROM industry_list LEFT JOIN ranges USING (industry_key)
    WHERE naics <> '' AND industry_desc IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY naics ORDER BY sector IS NULL, line_no) = 1
),
factors AS (
    SELECT year, survey_naics AS naics, l_w
    FROM factors_by_label JOIN codes USING (industry) JOIN survey_sector_codes USING (naics)
),
ratios AS (
    SELECT k.* REPLACE (coalesce(sector, k.naics) AS naics)
    FROM klems_ratios k LEFT JOIN ranges ON industry_key = k.naics
    WHERE NOT EXISTS (SELECT 1 FROM klems_ratios own WHERE own.year = k.year AND own.naics = sector)
),
matches AS (
    SELECT
        target, year, tot_emp,
        tot_emp * a_mean * l_w * (1 + gos_coe + enepsi_coe + if(top_coe < 0, 0, top_coe)) AS cost
    FROM occupation_wages JOIN factors USING (year, naics) JOIN ratios USING (year, naics)
)
SELECT
    target,
    year,
    sum(tot_emp)::BIGINT AS employment,
    CASE
        WHEN count(cost) = count(*) THEN sum(cost) / nullif(sum(tot_emp), 0) / 12
    END AS cost_by_industry
FROM matches
GROUP BY target, year
