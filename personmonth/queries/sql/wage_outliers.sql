WITH centred AS (
    SELECT
        row_id, year, occ_code, a_mean,
        median(a_mean::DOUBLE) OVER (PARTITION BY year, occ_code) AS median_wage
    FROM current_estimates
    WHERE usable
)
SELECT *, median(abs(a_mean - median_wage)) OVER (PARTITION BY year, occ_code) AS deviation
FROM centred
QUALIFY deviation > 0 AND abs(a_mean - median_wage) > 5 * deviation
