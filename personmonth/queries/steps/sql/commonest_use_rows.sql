SELECT
    (row_number() OVER (ORDER BY count(*) DESC, row_code))::INTEGER AS position,
    row_code,
    count(*) AS n_records
FROM use_records
WHERE row_code IS NOT NULL
GROUP BY row_code
QUALIFY position <= 8
