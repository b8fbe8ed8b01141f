SELECT
    list_max([band FOR band IN [0, 10, 100, 150, 200] IF band <= budget_musd]) AS band_from,
    count(*) AS films,
    count(*) FILTER (revenue_musd < budget_musd) AS loss_making,
    sum(revenue_musd) / sum(budget_musd) AS pooled_roi,
    median(revenue_musd) AS median_revenue_musd,
    max(revenue_musd) AS top_revenue_musd
FROM movie_catalog
WHERE budget_musd > 0 AND revenue_musd IS NOT NULL
GROUP BY band_from
