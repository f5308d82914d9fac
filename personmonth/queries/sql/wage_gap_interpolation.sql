WITH spans AS (
    SELECT
        target, naics, year AS first_year, a_mean AS first_wage,
        lead(year) OVER series AS next_year, lead(a_mean) OVER series AS next_wage
    FROM occupation_wages
    WHERE a_mean IS NOT NULL
    WINDOW series AS (PARTITION BY target, naics ORDER BY year)
),
years AS (
    SELECT *, unnest(range(first_year, coalesce(next_year, first_year + 1)))::INTEGER AS year
    FROM spans
)
SELECT
    target,
    naics,
    year,
    CASE
        WHEN year = first_year THEN first_wage
        ELSE (first_wage * (next_year - year) + next_wage * (year - first_year))
            / (next_year - first_year)
    END AS a_mean,
    year <> first_year AS interpolated
FROM years
