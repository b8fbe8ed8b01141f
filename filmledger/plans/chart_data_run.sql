SELECT
    'revenue_vs_budget' AS chart, 'film' AS series, id::VARCHAR AS label,
    budget_musd AS x, revenue_musd AS y
FROM (${charts/chart_revenue_vs_budget})
UNION ALL
SELECT 'revenue_vs_budget', 'trend', step::VARCHAR, budget_musd, fitted_revenue_musd
FROM (${charts/chart_regression_line})
UNION ALL
SELECT 'popularity_vs_rating', 'film', id::VARCHAR, vote_average, popularity
FROM (${charts/chart_popularity_vs_rating})
UNION ALL
SELECT 'roi_by_genre', 'mean_roi', genre, NULL, mean_roi
FROM (${charts/chart_roi_by_genre})
UNION ALL
SELECT 'yearly_trends', series, release_year::VARCHAR, NULL, y
FROM (${charts/chart_yearly_trends}) UNPIVOT (y FOR series IN (COLUMNS('mean_.*')))
UNION ALL
SELECT 'franchise_means', series, type, NULL, y
FROM (${charts/chart_franchise_means}) UNPIVOT (y FOR series IN (COLUMNS('mean_.*')))
