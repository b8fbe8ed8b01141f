WITH entries AS (
    SELECT id, entry.id AS person_id, entry.name AS name
    FROM (SELECT id, unnest(cast_raw) AS entry FROM raw_movies)
    UNION
    SELECT id, entry.id, entry.name
    FROM (SELECT id, unnest(crew_raw) AS entry FROM raw_movies)
)
SELECT
    person_id,
    name,
    count(*) OVER (PARTITION BY name) AS ids_for_name,
    count(*) OVER (PARTITION BY person_id) AS names_for_id,
    count(*) AS films
FROM entries
WHERE id IS NOT NULL AND person_id IS NOT NULL AND trim(name, ' ') <> ''
GROUP BY person_id, name
QUALIFY ids_for_name > 1 OR names_for_id > 1
