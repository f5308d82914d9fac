WITH newest AS (
    SELECT *
    FROM use_records
    WHERE year IS NOT NULL AND col_code IS NOT NULL
    QUALIFY rank() OVER (PARTITION BY year, col_code ORDER BY fetched_at DESC, response_id DESC) = 1
)
SELECT
    year,
    col_code AS naics,
    max(value) FILTER (label = 'Total Intermediate') AS intermediate,
    max(value) FILTER (label = 'Compensation of employees') AS compensation,
    max(value) FILTER (label = 'Gross operating surplus') AS surplus,
    max(value) FILTER (label = 'Other taxes on production') AS taxes
FROM newest JOIN use_total_labels USING (label)
GROUP BY year, col_code
HAVING count(DISTINCT label) = count(*) AND count(value) = count(*)
