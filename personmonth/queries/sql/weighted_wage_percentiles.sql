WITH running AS (
    SELECT
        year, occ_code, a_mean,
        sum(tot_emp) OVER (PARTITION BY year, occ_code ORDER BY a_mean) AS reached,
        sum(tot_emp) OVER (PARTITION BY year, occ_code) AS total
    FROM current_estimates
    WHERE usable
)
SELECT
    year,
    occ_code,
    max(total)::BIGINT AS tot_emp,
    min(a_mean) FILTER (100 * reached >= 10 * total) AS p10,
    min(a_mean) FILTER (100 * reached >= 50 * total) AS p50,
    min(a_mean) FILTER (100 * reached >= 90 * total) AS p90
FROM running
GROUP BY year, occ_code
