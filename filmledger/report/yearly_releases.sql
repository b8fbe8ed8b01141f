WITH dated AS (
    SELECT
        id,
        year(release_date) AS release_year,
        revenue_musd::DECIMAL(18, 2) - budget_musd::DECIMAL(18, 2) AS profit
    FROM movie_catalog
), years AS (
    SELECT unnest(generate_series(min(release_year), max(release_year))) AS release_year FROM dated
)
SELECT
    years.release_year::INT AS release_year,
    count(id) AS films,
    (sum(count(id)) OVER (ORDER BY years.release_year ROWS 4 PRECEDING))::BIGINT
        AS films_last_5_years,
    avg(profit) AS mean_profit_musd,
    first(id ORDER BY profit DESC, id) FILTER (profit IS NOT NULL) AS top_profit_id
FROM years LEFT JOIN dated ON dated.release_year = years.release_year
GROUP BY years.release_year
