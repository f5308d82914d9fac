WITH expected AS (
    SELECT year, naics, unnest((SELECT list(label) FROM klems_labels)) AS label FROM klems_accounts
)
SELECT year, naics, label, value
FROM expected LEFT JOIN current_klems_records USING (year, naics, label)
