WITH tags AS (
    SELECT id, genre, count(*) OVER (PARTITION BY genre) AS films FROM (${rollups/film_genres})
)
SELECT
    a.genre AS genre_a,
    b.genre AS genre_b,
    count(*) AS films_both,
    a.films AS films_a,
    b.films AS films_b,
    count(*) / a.films AS share_of_a,
    count(*) / (a.films + b.films - count(*)) AS overlap
FROM tags AS a JOIN tags AS b ON a.id = b.id AND a.genre <> b.genre
GROUP BY a.genre, b.genre, a.films, b.films
