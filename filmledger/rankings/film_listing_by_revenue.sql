SELECT
    row_number() OVER (ORDER BY revenue_musd DESC NULLS LAST, id) AS position,
    id, title, year(release_date)::INT AS release_year, budget_musd, revenue_musd, vote_average
FROM movie_catalog
ORDER BY position
