SELECT
    year,
    naics,
    compensation,
    intermediate / nullif(compensation, 0) AS ti_coe,
    surplus / nullif(compensation, 0) AS gos_coe,
    taxes / nullif(compensation, 0) AS top_coe
FROM use_totals
