WITH cells AS (
    SELECT year, area_id, occ_code, sum(tot_emp)::BIGINT AS tot_emp
    FROM current_estimates
    WHERE usable
    GROUP BY year, area_id, occ_code
)
SELECT
    *,
    (tot_emp / sum(tot_emp) OVER (PARTITION BY year, area_id))
        / (sum(tot_emp) OVER (PARTITION BY year, occ_code) / sum(tot_emp) OVER (PARTITION BY year))
        AS quotient
FROM cells
