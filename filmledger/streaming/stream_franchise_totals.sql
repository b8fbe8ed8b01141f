SELECT
    belongs_to_collection.name AS franchise,
    count(*) AS movie_count,
    sum(nullif(budget, 0))::BIGINT AS total_budget,
    sum(nullif(revenue, 0))::BIGINT AS total_revenue
FROM (${ingestion/current_films})
WHERE status = 'Released' AND title IS NOT NULL AND trim(franchise, ' ') <> ''
GROUP BY franchise
