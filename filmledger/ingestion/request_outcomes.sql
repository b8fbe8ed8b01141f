WITH last_calls AS (
    SELECT
        *,
        count(*) OVER (PARTITION BY request_id) AS attempts,
        count(*) FILTER (http_status = 429) OVER (PARTITION BY request_id) AS rate_limited
    FROM (${ingestion/distinct_calls})
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY attempt DESC, response_id DESC) = 1
)
SELECT
    request_id,
    fetch_requests.batch_id,
    fetch_requests.movie_id,
    CASE
        WHEN response_id IS NULL THEN 'unanswered'
        WHEN succeeded THEN if(downloaded, 'fetched', 'bad_body')
        WHEN retryable THEN if(attempt >= 3, 'exhausted', 'retry_due')
        WHEN http_status = 404 THEN 'not_found'
        ELSE 'skipped'
    END AS outcome,
    coalesce(attempts, 0) AS attempts,
    coalesce(rate_limited, 0) AS rate_limited,
    http_status AS last_status
FROM fetch_requests LEFT JOIN last_calls USING (request_id)
