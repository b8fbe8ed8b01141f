SELECT *, year(release_date)::INT AS release_year
FROM movie_catalog
WHERE budget_musd IS NOT NULL AND revenue_musd IS NOT NULL AND release_date IS NOT NULL
