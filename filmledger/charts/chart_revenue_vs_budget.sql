SELECT
    id, title, release_year, budget_musd, revenue_musd,
    coalesce(
        (release_year - min(release_year) OVER ())
            / nullif(max(release_year) OVER () - min(release_year) OVER (), 0),
        0
    ) AS year_shade,
    row_number() OVER (ORDER BY revenue_musd DESC, id) <= 5 AS labelled
FROM (${charts/money_points})
