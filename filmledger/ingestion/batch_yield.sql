WITH batches AS (
    SELECT
        requests.batch_id,
        min(requested_at) AS started_at,
        count(DISTINCT request_id) AS requested,
        count(DISTINCT request_id) FILTER (calls.downloaded) AS downloaded,
        count(DISTINCT requests.movie_id) FILTER (calls.downloaded) AS distinct_movies,
        count(response_id) AS attempts
    FROM fetch_requests AS requests
    LEFT JOIN (${ingestion/distinct_calls}) AS calls USING (request_id)
    GROUP BY requests.batch_id
)
SELECT *, downloaded / requested AS yield_share, downloaded = 0 AS is_empty
FROM batches
