SELECT
    director_name,
    count(*) AS total_movies,
    sum(revenue_e9) // 10000000 / 100 AS total_revenue_musd,
    round(sum(rating_e9) // count(rating_e9) * 0.000000001, 3)::DOUBLE AS mean_rating
FROM (
    SELECT *, unnest(string_split(director, '|')) AS director_name FROM (${rollups/decimal_films})
)
WHERE trim(director_name, ' ') <> ''
GROUP BY director_name
ORDER BY total_revenue_musd DESC NULLS LAST, director_name
