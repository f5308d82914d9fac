-- The cost records of each industry-year's newest answer, unless one is repeated or unreadable.
WITH newest AS (
    SELECT *
    FROM klems_records
    WHERE year IS NOT NULL AND industry IS NOT NULL
    QUALIFY rank() OVER (PARTITION BY year, industry ORDER BY fetched_at DESC, response_id DESC) = 1
)
SELECT year, industry AS naics, response_id, label, value
FROM newest JOIN klems_labels USING (label)
WINDOW account AS (PARTITION BY year, industry)
QUALIFY count(DISTINCT label) OVER account = count(*) OVER account
    AND count(value) OVER account = count(*) OVER account
