WITH fit AS (
    SELECT
        regr_slope(revenue_musd, budget_musd) AS slope,
        regr_intercept(revenue_musd, budget_musd) AS intercept,
        min(budget_musd) AS lowest,
        max(budget_musd) AS highest,
        1.05 * greatest(max(budget_musd), max(revenue_musd)) AS axis_limit
    FROM (${charts/money_points})
)
SELECT
    step::INT AS step,
    lowest + (highest - lowest) * step / 199 AS budget_musd,
    intercept + slope * budget_musd AS fitted_revenue_musd,
    slope, intercept, axis_limit
FROM (SELECT *, unnest(range(200)) AS step FROM fit WHERE lowest < highest)
