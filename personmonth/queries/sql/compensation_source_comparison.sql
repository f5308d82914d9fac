SELECT
    year,
    naics,
    CASE WHEN k.year IS NULL THEN 'use' WHEN u.year IS NULL THEN 'klems' ELSE 'both' END
        AS found_in,
    k.compensation AS klems_compensation,
    u.compensation AS use_compensation,
    u.compensation / nullif(k.compensation, 0) AS ratio
FROM klems_accounts k FULL JOIN all_industry_use_ratios u USING (year, naics)
