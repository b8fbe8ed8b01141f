-- Each film once for each of its actors, with the place where the cast first names them.
WITH pieces AS (
    SELECT
        *,
        trim(unnest(string_split(cast_names, '|')), ' ') AS actor,
        generate_subscripts(string_split(cast_names, '|'), 1) AS place
    FROM movie_catalog
)
SELECT id, release_date, revenue_musd, vote_average, actor, min(place) AS place
FROM pieces
WHERE actor <> ''
GROUP BY ALL
