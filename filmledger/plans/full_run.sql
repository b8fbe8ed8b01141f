WITH raw_movies AS MATERIALIZED (${ingestion/latest_fetched_records}),
movie_catalog AS MATERIALIZED (${plans/clean_movies})
SELECT * FROM (${plans/advanced_analysis_run})
UNION ALL
SELECT kpi, row_number() OVER (PARTITION BY kpi ORDER BY rank, id)::INT, title, value
FROM (${plans/kpi_rankings})
