SELECT 1 AS edition, * FROM movie_catalog
UNION ALL
SELECT 2, * FROM (${plans/clean_movies})
