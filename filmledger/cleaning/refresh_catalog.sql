WITH raw_movies AS MATERIALIZED (${ingestion/latest_fetched_records}),
passing AS MATERIALIZED (${plans/clean_movies}),
merged AS (
    SELECT *, if(id IN (SELECT id FROM movie_catalog), 'updated', 'inserted') AS action
    FROM passing
    UNION ALL
    SELECT *, if(id IN (SELECT id FROM raw_movies), 'deleted', 'kept')
    FROM movie_catalog
    WHERE id NOT IN (SELECT id FROM passing)
)
SELECT
    id, action, title, release_date, genres, director,
    budget_musd, revenue_musd, vote_count, vote_average
FROM merged
