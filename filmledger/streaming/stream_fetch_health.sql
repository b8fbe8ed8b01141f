SELECT
    date_trunc('hour', fetched_at) AS hour_start,
    count(*) AS calls,
    count(*) FILTER (call_log.succeeded) AS succeeded,
    count(*) FILTER (call_log.retryable) AS retryable,
    count(*) FILTER (NOT call_log.succeeded AND NOT call_log.retryable) AS skipped,
    count(*) FILTER (http_status = 429) AS rate_limited,
    count(*) FILTER (landed_at > fetched_at + INTERVAL 10 MINUTES) AS late,
    avg(elapsed_ms) AS mean_elapsed_ms
FROM (${ingestion/distinct_calls}) AS call_log
GROUP BY hour_start
