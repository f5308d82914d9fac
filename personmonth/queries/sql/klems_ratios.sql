SELECT
    year,
    naics,
    taxes / nullif(compensation, 0) AS top_coe,
    intermediate / nullif(compensation, 0) AS ii_coe,
    surplus / nullif(compensation, 0) AS gos_coe,
    (energy + services) / nullif(compensation, 0) AS enepsi_coe
FROM klems_accounts
