SELECT
    (floor(budget_musd / 5) * 5)::BIGINT AS budget_from,
    (floor(revenue_musd / 10) * 10)::BIGINT AS revenue_from,
    count(*) AS films,
    count(*) FILTER (revenue_musd < budget_musd) AS loss_making,
    avg(release_year) AS mean_year,
    first(id ORDER BY revenue_musd DESC, id) AS top_film_id
FROM (${charts/money_points})
GROUP BY budget_from, revenue_from
