SELECT
    id, record_id, fetched_at, title, status, revenue, vote_count, popularity,
    cast_count, crew_count
FROM (${plans/ingest_movies})
WHERE id IS NOT NULL
