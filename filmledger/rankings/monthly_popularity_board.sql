WITH months AS (
    SELECT DISTINCT date_trunc('month', fetched_at)::DATE AS month_start FROM raw_movies
), standing AS (
    SELECT month_start, id, title, status, popularity
    FROM months JOIN raw_movies ON fetched_at < month_start + INTERVAL 1 MONTH
    WHERE id IS NOT NULL
    QUALIFY
        row_number() OVER (
            PARTITION BY month_start, id ORDER BY fetched_at DESC, record_id DESC
        ) = 1
), boards AS (
    SELECT
        month_start,
        rank() OVER (PARTITION BY month_start ORDER BY popularity DESC)::INT AS rank,
        id, title, popularity
    FROM standing
    WHERE status = 'Released' AND title IS NOT NULL AND popularity IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY month_start ORDER BY popularity DESC, id) <= 5
)
SELECT boards.*, earlier.rank AS previous_rank
FROM boards
LEFT JOIN boards AS earlier
    ON earlier.id = boards.id AND earlier.month_start + INTERVAL 1 MONTH = boards.month_start
