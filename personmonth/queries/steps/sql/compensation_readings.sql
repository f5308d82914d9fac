SELECT 'klems' AS source, year, naics, compensation FROM klems_accounts
UNION ALL
SELECT 'use', year, naics, compensation FROM all_industry_use_ratios
