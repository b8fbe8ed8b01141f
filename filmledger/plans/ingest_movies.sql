SELECT
    record_id, id, fetched_at, title, status, release_date,
    budget, revenue, runtime, popularity, vote_average, vote_count,
    belongs_to_collection.name AS collection_name,
    len(genres)::INT AS genre_count,
    len(cast_raw)::INT AS cast_count,
    len(crew_raw)::INT AS crew_count
FROM (${ingestion/latest_fetched_records})
