WITH sections (section, position, label, value) AS (
    SELECT
        'search_genres_and_actor',
        row_number() OVER (ORDER BY vote_average DESC NULLS LAST, id), title, vote_average
    FROM (${search/search_genres_and_actor})
    UNION ALL
    SELECT
        'search_actor_and_director',
        row_number() OVER (ORDER BY runtime NULLS FIRST, id), title, runtime
    FROM (${search/search_actor_and_director})
    UNION ALL
    SELECT 'franchise_vs_standalone', row_number() OVER (ORDER BY type), type, mean_revenue_musd
    FROM (${rollups/franchise_type_means})
    UNION ALL
    SELECT
        'top_franchises',
        row_number() OVER (ORDER BY total_revenue_musd DESC NULLS LAST, belongs_to_collection),
        belongs_to_collection, total_revenue_musd
    FROM (${rollups/top_franchises})
    UNION ALL
    SELECT
        'top_directors',
        row_number() OVER (ORDER BY total_revenue_musd DESC NULLS LAST, director_name),
        director_name, total_revenue_musd
    FROM (${rollups/top_directors})
)
SELECT section, position::INT AS position, label, value
FROM sections
WHERE position <= 20
