SELECT
    record_id, id, fetched_at, title, status, overview,
    belongs_to_collection.name AS collection_name,
    len(genres)::INT AS genre_count,
    len(cast_raw)::INT AS cast_count,
    len(crew_raw)::INT AS crew_count
FROM raw_movies
QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, record_id DESC) = 1
