WITH tagged AS (
    SELECT * FROM (${rollups/film_genres})
    UNION ALL
    SELECT *, NULL FROM movie_catalog
), classed AS (
    SELECT
        *,
        (floor(year(release_date) / 10) * 10)::INT AS decade,
        if(trim(belongs_to_collection, ' ') <> '', 'Franchise', 'Standalone') AS type
    FROM tagged
    WHERE release_date IS NOT NULL
)
SELECT
    genre, decade, type,
    count(*) AS films,
    sum(budget_musd) AS total_budget_musd,
    sum(revenue_musd) AS total_revenue_musd,
    avg(vote_average) AS mean_rating
FROM classed
GROUP BY genre, CUBE (decade, type)
