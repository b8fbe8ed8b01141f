-- The calls that each request makes if the service answers as service_replies says.
WITH replies AS (
    SELECT *, delay_ms > 10000 OR http_status IS NULL AS is_lost
    FROM service_replies
    QUALIFY row_number() OVER (PARTITION BY movie_id, attempt ORDER BY reply_id) = 1
),
offered AS (
    SELECT
        tries.*,
        CASE WHEN reply_id IS NULL THEN 404 WHEN is_lost THEN NULL ELSE http_status END AS http_status,
        CASE WHEN is_lost THEN NULL ELSE body END AS body
    FROM (SELECT *, unnest([1, 2, 3]) AS attempt FROM fetch_requests) AS tries
    LEFT JOIN replies USING (movie_id, attempt)
)
SELECT *
FROM offered
QUALIFY attempt <= coalesce(
    min(attempt) FILTER (http_status < 500 AND http_status <> 429) OVER (PARTITION BY request_id), 3
)
