SELECT
    response_id, downloaded AS readable, id, title, overview, budget, runtime, vote_average,
    len(cast_raw)::INT AS cast_count,
    len(crew_raw)::INT AS crew_count
FROM (${ingestion/distinct_calls})
LEFT JOIN (${ingestion/fetched_records}) ON record_id = response_id
WHERE succeeded
