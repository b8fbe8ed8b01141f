-- The exact columns of the franchise comparison; its median is an estimate.
SELECT
    type,
    count(*) AS movie_count,
    round(sum(revenue_e9) // count(revenue_e9) * 0.000000001, 2)::DOUBLE AS mean_revenue_musd,
    round(sum(budget_e9) // count(budget_e9) * 0.000000001, 2)::DOUBLE AS mean_budget_musd,
    round(sum(popularity_e9) // count(popularity_e9) * 0.000000001, 4)::DOUBLE AS mean_popularity,
    round(sum(rating_e9) // count(rating_e9) * 0.000000001, 3)::DOUBLE AS mean_rating
FROM (${rollups/decimal_films})
GROUP BY type
