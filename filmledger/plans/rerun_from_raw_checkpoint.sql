WITH movie_catalog AS MATERIALIZED (${plans/clean_movies})
SELECT * FROM (${plans/kpi_rankings})
