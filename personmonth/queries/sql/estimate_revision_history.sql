WITH releases AS (
    SELECT *, (area_id, year, naics, own_code, occ_code) AS estimate
    FROM survey_clean_rows
    QUALIFY row_id = max(row_id) OVER (PARTITION BY estimate, released_at)
),
starts AS (
    SELECT *
    FROM releases
    WINDOW timeline AS (PARTITION BY estimate ORDER BY released_at)
    QUALIFY row_number() OVER timeline = 1
        OR tot_emp IS DISTINCT FROM lag(tot_emp) OVER timeline
        OR a_mean IS DISTINCT FROM lag(a_mean) OVER timeline
)
SELECT
    row_id, area_id, year, naics, own_code, occ_code,
    (row_number() OVER life)::INTEGER AS version,
    tot_emp, a_mean,
    released_at AS valid_from,
    lead(released_at) OVER life AS valid_to
FROM starts
WINDOW life AS (PARTITION BY estimate ORDER BY released_at)
