SELECT
    id,
    belongs_to_collection,
    row_number() OVER franchise AS entry_number,
    (release_date - lag(release_date) OVER franchise)::INT AS days_since_previous,
    revenue_musd - lag(revenue_musd) OVER franchise AS revenue_change_musd,
    vote_average - lag(vote_average) OVER franchise AS rating_change,
    sum(revenue_musd) OVER franchise AS revenue_to_date_musd
FROM movie_catalog
WHERE release_date IS NOT NULL AND trim(belongs_to_collection, ' ') <> ''
WINDOW franchise AS (PARTITION BY belongs_to_collection ORDER BY release_date, id)
