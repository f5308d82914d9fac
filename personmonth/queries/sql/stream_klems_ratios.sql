SELECT *
FROM (SELECT DISTINCT year, naics, response_id FROM current_klems_records)
JOIN klems_ratios USING (year, naics)
