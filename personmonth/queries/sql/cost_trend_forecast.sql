WITH fits AS (
    SELECT
        target,
        count(*) AS n_years,
        max(year) + 1 AS forecast_year,
        regr_slope(ln(cost_aggregate), year) AS slope,
        regr_intercept(ln(cost_aggregate), year) AS intercept
    FROM monthly_cost_aggregate
    WHERE cost_aggregate > 0
    GROUP BY target
)
SELECT
    target,
    n_years,
    exp(slope) AS growth_factor,
    forecast_year,
    exp(intercept + slope * forecast_year) AS forecast_cost
FROM fits
WHERE n_years >= 3
