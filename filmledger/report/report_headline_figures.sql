WITH tags AS (${rollups/film_genres})
SELECT
    count(*) AS film_count,
    min(year(release_date))::INT AS first_year,
    max(year(release_date))::INT AS last_year,
    sum(revenue_musd) AS total_revenue_musd,
    sum(budget_musd) AS total_budget_musd,
    avg(revenue_musd) AS mean_revenue_musd,
    avg(budget_musd) AS mean_budget_musd,
    avg(revenue_musd - budget_musd) AS mean_profit_musd,
    avg(revenue_musd / if(budget_musd > 0, budget_musd, NULL)) AS mean_roi,
    avg(vote_average) AS mean_rating,
    median(vote_average) AS median_rating,
    avg(runtime) AS mean_runtime,
    avg(popularity) AS mean_popularity,
    avg(if(trim(belongs_to_collection, ' ') <> '', 1, 0)) AS franchise_share,
    (SELECT count(*) FROM tags) / nullif(count(*), 0) AS mean_genre_tags,
    (SELECT count(DISTINCT genre) FROM tags) AS distinct_genres,
    nullif(corr(popularity, vote_average), 'NaN') AS popularity_rating_corr
FROM movie_catalog
