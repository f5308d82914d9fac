SELECT
    naics,
    CASE naics WHEN '31' THEN '31-33' WHEN '44' THEN '44-45' WHEN '48' THEN '48-49' ELSE naics END
        AS survey_naics
FROM industry_code_map
