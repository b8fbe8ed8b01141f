WITH rated AS (
    SELECT (floor(year(release_date) / 10) * 10)::INT AS decade, popularity, vote_average
    FROM movie_catalog
    WHERE popularity IS NOT NULL AND vote_average IS NOT NULL
), scoped AS (
    SELECT * FROM rated WHERE decade IS NOT NULL
    UNION ALL
    SELECT NULL, popularity, vote_average FROM rated
), ranked AS (
    SELECT
        *,
        rank() OVER (PARTITION BY decade ORDER BY popularity)
            + count(*) OVER (PARTITION BY decade ORDER BY popularity) AS twice_popularity_rank,
        rank() OVER (PARTITION BY decade ORDER BY vote_average)
            + count(*) OVER (PARTITION BY decade ORDER BY vote_average) AS twice_rating_rank
    FROM scoped
    UNION ALL
    SELECT NULL, NULL, NULL, NULL, NULL
)
SELECT
    decade,
    count(popularity) AS films,
    avg(popularity) AS mean_popularity,
    nullif(corr(popularity, vote_average), 'NaN') AS pearson,
    nullif(corr(twice_popularity_rank, twice_rating_rank), 'NaN') AS spearman
FROM ranked
GROUP BY decade
