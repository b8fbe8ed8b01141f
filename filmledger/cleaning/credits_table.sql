WITH films AS (${ingestion/current_films}),
actors AS (
    SELECT id, generate_subscripts(cast_raw, 1)::INT AS position, unnest(cast_raw) AS entry
    FROM films
), crew AS (
    SELECT id, generate_subscripts(crew_raw, 1)::INT AS position, unnest(crew_raw) AS entry
    FROM films
)
SELECT
    id, 'cast' AS kind, position, entry.id AS person_id, entry.name AS name,
    entry['character'] AS role, NULL AS department
FROM actors
WHERE entry IS NOT NULL
UNION ALL
SELECT id, 'crew', position, entry.id, entry.name, entry.job, entry.department
FROM crew
WHERE entry IS NOT NULL
