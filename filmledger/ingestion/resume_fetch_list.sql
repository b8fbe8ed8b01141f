WITH settled AS (
    SELECT movie_id, max(fetched_at) AS last_settled_at
    FROM (${ingestion/distinct_calls})
    WHERE downloaded OR http_status = 404
    GROUP BY movie_id
)
SELECT movie_id, count(*) AS open_requests, min(requested_at) AS first_open_at, last_settled_at
FROM fetch_requests LEFT JOIN settled USING (movie_id)
WHERE NOT coalesce(last_settled_at >= requested_at, false)
GROUP BY movie_id, last_settled_at
