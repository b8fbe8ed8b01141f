WITH fetch_responses AS MATERIALIZED (
    SELECT request_id AS response_id, requested_at AS fetched_at, http_status, body
    FROM (${ingestion/answered_calls})
),
raw_movies AS MATERIALIZED (${ingestion/latest_fetched_records})
SELECT * FROM (${plans/full_run})
UNION ALL
SELECT 'run_counts', 1, 'requested', count(*) FROM fetch_requests
UNION ALL
SELECT 'run_counts', 2, 'downloaded', count(*) FROM (${ingestion/distinct_calls}) WHERE downloaded
UNION ALL
SELECT 'run_counts', 3, 'raw_records', count(*) FROM raw_movies
UNION ALL
SELECT 'run_counts', 4, 'cleaned', count(*) FROM (${plans/clean_movies})
