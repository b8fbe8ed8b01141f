-- The catalogue with its amounts and scores in billionths, which add and divide exactly.
SELECT
    *,
    if(trim(belongs_to_collection, ' ') <> '', 'Franchise', 'Standalone') AS type,
    (budget_musd::VARCHAR::DECIMAL(28, 9) * 1000000000)::HUGEINT AS budget_e9,
    (revenue_musd::VARCHAR::DECIMAL(28, 9) * 1000000000)::HUGEINT AS revenue_e9,
    (popularity::VARCHAR::DECIMAL(28, 9) * 1000000000)::HUGEINT AS popularity_e9,
    (vote_average::VARCHAR::DECIMAL(28, 9) * 1000000000)::HUGEINT AS rating_e9
FROM movie_catalog
