WITH raw_movies AS (
    FROM (${ingestion/latest_fetched_records})
), verdicts AS (
    SELECT raw_movies.id AS movie_id, record_id, coalesce(reason, 'published') AS verdict
    FROM raw_movies LEFT JOIN (${cleaning/cleaning_rejects}) USING (record_id)
), answers AS (
    SELECT
        movie_id,
        CASE
            WHEN bool_or(downloaded) THEN 'other_film'
            WHEN bool_or(succeeded) THEN 'bad_body'
            WHEN bool_or(http_status = 404) THEN 'not_found'
            ELSE 'failed'
        END AS answer
    FROM (${ingestion/distinct_calls})
    GROUP BY movie_id
)
SELECT movie_id, count(*) AS requests, coalesce(verdict, answer, 'unanswered') AS fate, record_id
FROM fetch_requests LEFT JOIN answers USING (movie_id) LEFT JOIN verdicts USING (movie_id)
GROUP BY ALL
