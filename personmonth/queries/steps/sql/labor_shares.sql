SELECT
    year,
    naics,
    compensation / nullif(value_added, 0) AS of_value_added,
    compensation / nullif(value_added + intermediate, 0) AS of_output
FROM klems_accounts
