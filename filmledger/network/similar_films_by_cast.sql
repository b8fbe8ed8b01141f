WITH roles AS (
    SELECT id, actor, count(*) OVER (PARTITION BY id) AS actors
    FROM (${rollups/film_actors})
    QUALIFY actors >= 3
), pairs AS (
    SELECT
        a.id AS id_a,
        b.id AS id_b,
        count(*)::INT AS shared_actors,
        count(*) / (a.actors + b.actors - count(*)) AS similarity
    FROM roles AS a JOIN roles AS b ON a.actor = b.actor AND a.id < b.id
    GROUP BY a.id, b.id, a.actors, b.actors
    HAVING similarity >= 0.6
)
SELECT
    pairs.*,
    coalesce(
        a.belongs_to_collection = b.belongs_to_collection
            AND trim(a.belongs_to_collection, ' ') <> '',
        false
    ) AS same_franchise
FROM pairs JOIN movie_catalog AS a ON a.id = id_a JOIN movie_catalog AS b ON b.id = id_b
