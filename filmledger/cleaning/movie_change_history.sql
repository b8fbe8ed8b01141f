WITH fetches AS (
    SELECT DISTINCT id, fetched_at, record_id, title, status, budget, revenue
    FROM raw_movies
    WHERE id IS NOT NULL
), marked AS (
    SELECT
        *,
        row_number() OVER film = 1
            OR title IS DISTINCT FROM lag(title) OVER film
            OR status IS DISTINCT FROM lag(status) OVER film
            OR budget IS DISTINCT FROM lag(budget) OVER film
            OR revenue IS DISTINCT FROM lag(revenue) OVER film AS starts_version
    FROM fetches
    WINDOW film AS (PARTITION BY id ORDER BY fetched_at, record_id)
), numbered AS (
    SELECT
        *,
        sum(starts_version::INT) OVER (PARTITION BY id ORDER BY fetched_at, record_id) AS version
    FROM marked
)
SELECT
    id, version::INT AS version, title, status, budget, revenue,
    min(fetched_at) AS valid_from,
    lead(min(fetched_at)) OVER (PARTITION BY id ORDER BY numbered.version) AS valid_to,
    count(*) AS records
FROM numbered
GROUP BY id, numbered.version, title, status, budget, revenue
