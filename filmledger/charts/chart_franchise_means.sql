SELECT
    type,
    count(id) AS films,
    avg(coalesce(revenue_musd, 0)) AS mean_revenue_musd,
    avg(coalesce(budget_musd, 0)) AS mean_budget_musd,
    avg(coalesce(popularity, 0)) AS mean_popularity,
    avg(coalesce(vote_average, 0)) AS mean_rating
FROM (VALUES ('Franchise', true), ('Standalone', false)) AS types (type, named)
LEFT JOIN movie_catalog
    ON named = regexp_matches(coalesce(belongs_to_collection, ''), '[^\pZ\t-\r\x1c-\x1f\x85]')
GROUP BY type
