SELECT
    belongs_to_collection,
    count(*) AS movie_count,
    sum(budget_e9) // 10000000 / 100 AS total_budget_musd,
    round(sum(budget_e9) // count(budget_e9) * 0.000000001, 2)::DOUBLE AS mean_budget_musd,
    sum(revenue_e9) // 10000000 / 100 AS total_revenue_musd,
    round(sum(revenue_e9) // count(revenue_e9) * 0.000000001, 2)::DOUBLE AS mean_revenue_musd,
    round(sum(rating_e9) // count(rating_e9) * 0.000000001, 3)::DOUBLE AS mean_rating
FROM (${rollups/decimal_films})
WHERE type = 'Franchise'
GROUP BY belongs_to_collection
ORDER BY total_revenue_musd DESC NULLS LAST, belongs_to_collection
