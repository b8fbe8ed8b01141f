SELECT
    genre,
    count(*) AS films,
    count(*) / (SELECT count(*) FROM movie_catalog) AS film_share,
    rank() OVER (ORDER BY count(*) DESC)::INT AS rank
FROM (${rollups/film_genres})
GROUP BY genre
