SELECT naics, year, compensation, max(compensation) OVER (PARTITION BY naics ORDER BY year) AS peak
FROM klems_accounts
