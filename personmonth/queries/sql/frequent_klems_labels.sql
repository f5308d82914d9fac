SELECT
    (row_number() OVER (ORDER BY count(*) DESC, label))::INTEGER AS position,
    label,
    count(*) AS n_records
FROM klems_records
WHERE label IS NOT NULL
GROUP BY label
QUALIFY position <= 8
