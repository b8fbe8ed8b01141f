-- In whole hundredths, so that a half is recognised exactly.
WITH cents AS (
    SELECT
        *,
        round(budget_musd * 100)::HUGEINT AS budget,
        round(revenue_musd * 100)::HUGEINT AS revenue
    FROM movie_catalog
)
SELECT
    id, title, budget_musd, revenue_musd,
    (revenue - budget) / 100 AS profit_musd,
    CASE
        WHEN budget > 0
        THEN sign(revenue) * ((abs(revenue) * 20000 + budget) // (2 * budget)) / 10000
    END AS roi
FROM cents
