WITH films AS (${ingestion/current_films}),
lists (id, kind, entries) AS (
    SELECT id, 'genre', [[e.id::VARCHAR, e.name] FOR e IN genres] FROM films
    UNION ALL
    SELECT id, 'company', [[e.id::VARCHAR, e.name] FOR e IN production_companies] FROM films
    UNION ALL
    SELECT id, 'franchise', [[e.id::VARCHAR, e.name] FOR e IN [belongs_to_collection]] FROM films
    UNION ALL
    SELECT id, 'country', [[e.iso_3166_1, e.name] FOR e IN production_countries] FROM films
    UNION ALL
    SELECT id, 'language', [[e.iso_639_1, e.english_name] FOR e IN spoken_languages] FROM films
),
mentions AS (
    SELECT id, kind, entry[1] AS entity_key, position::INT AS position, trim(entry[2], ' ') AS name
    FROM (
        SELECT id, kind, unnest(entries) AS entry, generate_subscripts(entries, 1) AS position
        FROM lists
    )
    WHERE entry[1] IS NOT NULL
),
names AS (
    SELECT kind, entity_key, name
    FROM mentions
    WHERE name <> ''
    GROUP BY kind, entity_key, name
    QUALIFY row_number() OVER (
        PARTITION BY kind, entity_key ORDER BY count(DISTINCT id) DESC, name
    ) = 1
)
SELECT id, kind, entity_key, position, name, count(*) OVER (PARTITION BY kind, entity_key) AS films
FROM (SELECT id, kind, entity_key, min(position) AS position FROM mentions GROUP BY ALL)
LEFT JOIN names USING (kind, entity_key)
