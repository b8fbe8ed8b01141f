WITH observations AS (
    SELECT
        metric,
        value,
        coalesce(trim(belongs_to_collection, ' ') <> '', false) AS in_franchise,
        avg(value) OVER (PARTITION BY metric, belongs_to_collection) AS group_mean
    FROM movie_catalog UNPIVOT (value FOR metric IN (revenue_musd, vote_average))
)
SELECT
    metric,
    count(value) FILTER (in_franchise) AS franchise_films,
    count(value) FILTER (NOT in_franchise) AS standalone_films,
    avg(value) FILTER (in_franchise) AS franchise_mean,
    avg(value) FILTER (NOT in_franchise) AS standalone_mean,
    (franchise_mean - standalone_mean) / nullif(sqrt(
        var_samp(value) FILTER (in_franchise) / franchise_films
            + var_samp(value) FILTER (NOT in_franchise) / standalone_films
    ), 0) AS welch_t,
    var_pop(group_mean) FILTER (in_franchise) / nullif(var_pop(value) FILTER (in_franchise), 0)
        AS between_franchise_share
FROM (VALUES ('revenue_musd'), ('vote_average')) AS metrics (metric)
LEFT JOIN observations USING (metric)
GROUP BY metric
