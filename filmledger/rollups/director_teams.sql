WITH teams AS (
    SELECT
        director AS team,
        count(*) AS films,
        sum(revenue_musd::DECIMAL(18, 2))::DOUBLE AS total_revenue_musd,
        avg(revenue_musd) AS mean_revenue_musd
    FROM movie_catalog
    WHERE trim(director, ' |') <> ''
    GROUP BY director
)
SELECT row_number() OVER (ORDER BY total_revenue_musd DESC NULLS LAST, team)::INT AS position, *
FROM teams
QUALIFY position <= 10
