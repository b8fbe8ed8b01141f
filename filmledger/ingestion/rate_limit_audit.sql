WITH loads AS (
    SELECT
        batch_id,
        http_status,
        count(*) OVER (
            PARTITION BY batch_id ORDER BY fetched_at
            RANGE BETWEEN INTERVAL 9999999 MICROSECONDS PRECEDING AND CURRENT ROW
        ) AS calls_in_period
    FROM (${ingestion/distinct_calls})
)
SELECT
    batch_id,
    count(*) AS calls,
    max(calls_in_period) AS peak_load,
    count(*) FILTER (calls_in_period > 40) AS over_limit,
    count(*) FILTER (http_status = 429) AS rate_limited,
    count(*) FILTER (http_status = 429 AND calls_in_period > 40) AS rate_limited_over_limit
FROM loads
GROUP BY batch_id
