WITH both_sides AS (
    SELECT false AS incoming, id, fetched_at, title, status, budget, revenue, vote_count, popularity
    FROM (${ingestion/current_films})
    UNION ALL
    SELECT true, id, fetched_at, title, status, budget, revenue, vote_count, popularity
    FROM (${ingestion/latest_fetched_records})
    WHERE id IS NOT NULL
)
SELECT
    id,
    CASE count(*) OVER (PARTITION BY id)
        WHEN 1 THEN if(incoming, 'inserted', 'kept')
        ELSE if(incoming, 'updated', 'stale')
    END AS action,
    * EXCLUDE (id, incoming)
FROM both_sides
QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, incoming DESC) = 1
