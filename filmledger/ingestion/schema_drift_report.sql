WITH documents AS MATERIALIZED (
    SELECT
        fetched_at,
        body,
        [
            'adult', 'backdrop_path', 'belongs_to_collection', 'budget', 'credits', 'genres',
            'homepage', 'id', 'imdb_id', 'origin_country', 'original_language', 'original_title',
            'overview', 'popularity', 'poster_path', 'production_companies',
            'production_countries', 'release_date', 'revenue', 'runtime', 'spoken_languages',
            'status', 'tagline', 'title', 'video', 'vote_average', 'vote_count'
        ] AS expected_keys
    FROM (${ingestion/distinct_calls})
    WHERE downloaded
), fields AS (
    SELECT *, unnest(list_distinct(json_keys(body) || expected_keys)) AS field FROM documents
)
SELECT
    field,
    CASE coalesce(json_type(body, '/' || field), 'MISSING')
        WHEN 'MISSING' THEN 'missing'
        WHEN 'NULL' THEN 'null'
        WHEN 'BOOLEAN' THEN 'boolean'
        WHEN 'VARCHAR' THEN 'string'
        WHEN 'ARRAY' THEN 'array'
        WHEN 'OBJECT' THEN 'object'
        ELSE 'number'
    END AS kind,
    list_contains(expected_keys, field) AS expected,
    count(*) AS responses,
    min(fetched_at) AS first_seen,
    max(fetched_at) AS last_seen
FROM fields
GROUP BY ALL
