SELECT
    fetched_at::DATE AS fetch_day, id, record_id,
    count(*) OVER (PARTITION BY fetched_at::DATE, id) AS fetches,
    title, vote_count, popularity
FROM (${ingestion/fetched_records})
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY fetch_day, id ORDER BY fetched_at DESC, record_id DESC) = 1
