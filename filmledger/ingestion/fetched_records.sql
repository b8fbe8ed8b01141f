-- One record per readable document, with the fields that later steps use.
WITH parsed AS (
    SELECT
        response_id AS record_id,
        fetched_at,
        unnest(from_json(CASE WHEN downloaded THEN body END, '{
            "id": "BIGINT", "title": "VARCHAR", "tagline": "VARCHAR", "overview": "VARCHAR",
            "status": "VARCHAR", "release_date": "VARCHAR", "original_language": "VARCHAR",
            "poster_path": "VARCHAR", "backdrop_path": "VARCHAR", "origin_country": ["VARCHAR"],
            "budget": "BIGINT", "revenue": "BIGINT", "runtime": "BIGINT", "vote_count": "BIGINT",
            "vote_average": "DOUBLE", "popularity": "DOUBLE",
            "belongs_to_collection": {"name": "VARCHAR"},
            "genres": [{"name": "VARCHAR"}],
            "production_companies": [{"name": "VARCHAR"}],
            "production_countries": [{"name": "VARCHAR"}],
            "spoken_languages": [{"english_name": "VARCHAR"}],
            "credits": {
                "cast": [{"name": "VARCHAR"}], "crew": [{"name": "VARCHAR", "job": "VARCHAR"}]
            }
        }'))
    FROM (${ingestion/distinct_calls})
    WHERE downloaded
)
SELECT
    * EXCLUDE (credits),
    coalesce(credits['cast'], []) AS cast_raw,
    coalesce(credits['crew'], []) AS crew_raw
FROM parsed
