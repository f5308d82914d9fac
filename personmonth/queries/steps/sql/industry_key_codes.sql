SELECT line_no, industry_key, nullif(regexp_extract(industry_key, '[0-9]+-?[0-9]+'), '') AS naics
FROM industry_list
