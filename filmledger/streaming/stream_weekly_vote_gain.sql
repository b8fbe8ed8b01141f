SELECT
    id,
    date_trunc('week', fetched_at)::DATE AS week_start,
    count(DISTINCT record_id) AS fetches,
    first(vote_count ORDER BY fetched_at, record_id) AS first_votes,
    last(vote_count ORDER BY fetched_at, record_id) AS last_votes,
    last_votes - first_votes AS vote_gain,
    max(popularity) AS peak_popularity
FROM raw_movies
WHERE id IS NOT NULL AND vote_count IS NOT NULL
GROUP BY id, week_start
