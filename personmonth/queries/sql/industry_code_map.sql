SELECT
    regexp_extract(industry_key, '[0-9]+-?[0-9]+') AS naics,
    replace(arg_min(industry_desc, line_no), ' (A,Q)', '') AS industry
FROM industry_list
WHERE naics <> '' AND industry_desc IS NOT NULL
GROUP BY naics
