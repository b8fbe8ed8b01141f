WITH directors AS (
    SELECT DISTINCT id, trim(unnest(string_split(director, '|')), ' ') AS director_name
    FROM movie_catalog
), careers AS (
    SELECT *, count(*) OVER (PARTITION BY director_name) AS directed
    FROM directors
    WHERE director_name <> ''
)
SELECT
    actor,
    director_name,
    count(*) AS films,
    sum(revenue_musd) AS total_revenue_musd,
    avg(vote_average) AS mean_rating,
    count(*) / directed AS share_of_director
FROM (${rollups/film_actors}) JOIN careers USING (id)
GROUP BY actor, director_name, directed
HAVING count(*) >= 2
