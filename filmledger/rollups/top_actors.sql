SELECT
    actor,
    count(*) AS films,
    count(*) FILTER (leads) AS lead_roles,
    sum(revenue_musd) AS total_revenue_musd,
    avg(vote_average) AS mean_rating,
    min(year(release_date))::INT AS first_year,
    max(year(release_date))::INT AS last_year,
    first(id ORDER BY revenue_musd DESC, id) FILTER (revenue_musd IS NOT NULL) AS biggest_film_id
FROM (SELECT *, place = min(place) OVER (PARTITION BY id) AS leads FROM (${rollups/film_actors}))
GROUP BY actor
