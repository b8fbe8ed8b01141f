SELECT
    release_year,
    count(*) AS films,
    avg(budget_musd) AS mean_budget_musd,
    avg(revenue_musd) AS mean_revenue_musd,
    avg(revenue_musd) - avg(budget_musd) AS mean_profit_musd
FROM (${charts/money_points})
GROUP BY release_year
ORDER BY release_year
