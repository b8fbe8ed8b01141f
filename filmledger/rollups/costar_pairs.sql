WITH roles AS (${rollups/film_actors})
SELECT
    a.actor AS actor_a,
    b.actor AS actor_b,
    count(*) AS films,
    sum(a.revenue_musd) AS total_revenue_musd,
    min(a.release_date) AS first_release,
    max(a.release_date) AS last_release
FROM roles AS a JOIN roles AS b ON a.id = b.id AND a.actor < b.actor
GROUP BY a.actor, b.actor
HAVING count(*) >= 3
