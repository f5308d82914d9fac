SELECT
    year,
    naics,
    energy / nullif(intermediate, 0) AS energy,
    materials / nullif(intermediate, 0) AS materials,
    services / nullif(intermediate, 0) AS services
FROM klems_accounts
