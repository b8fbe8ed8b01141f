SELECT
    requests.request_id,
    requests.batch_id,
    requests.movie_id,
    count(fetched_at) > 0 AS delivered,
    min(fetched_at) AS delivered_at,
    epoch(min(fetched_at) - requested_at) AS wait_seconds
FROM fetch_requests AS requests
LEFT JOIN fetch_responses AS responses
    ON responses.request_id = requests.request_id
    AND http_status BETWEEN 200 AND 299
    AND fetched_at BETWEEN requested_at AND requested_at + INTERVAL 10 SECONDS
GROUP BY requests.request_id, requests.batch_id, requests.movie_id, requested_at
