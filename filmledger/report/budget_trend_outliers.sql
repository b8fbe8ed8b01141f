WITH fitted AS (
    SELECT
        id, title, budget_musd, revenue_musd,
        regr_intercept(revenue_musd, budget_musd) OVER ()
            + budget_musd * regr_slope(revenue_musd, budget_musd) OVER () AS fitted_revenue_musd,
        revenue_musd - fitted_revenue_musd AS residual_musd
    FROM (${charts/money_points})
    QUALIFY min(budget_musd) OVER () < max(budget_musd) OVER ()
)
SELECT *, residual_musd / nullif(sqrt(avg(residual_musd ** 2) OVER ()), 0) AS score
FROM fitted
QUALIFY abs(score) > 3
