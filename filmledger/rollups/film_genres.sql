-- Each film once for each of its genres.
SELECT DISTINCT * EXCLUDE (piece), trim(piece, ' ') AS genre
FROM (SELECT *, unnest(string_split(genres, '|')) AS piece FROM movie_catalog)
WHERE genre <> ''
