WITH identities AS (
    SELECT
        year, naics, 'value_added' AS identity_name,
        value_added AS reported, compensation + taxes + surplus AS computed
    FROM klems_accounts
    UNION ALL
    SELECT year, naics, 'intermediate', intermediate, energy + materials + services
    FROM klems_accounts
)
SELECT * FROM identities WHERE abs(reported - computed) > 0.25
