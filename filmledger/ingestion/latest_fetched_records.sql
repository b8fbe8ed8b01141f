SELECT *
FROM (${ingestion/fetched_records})
QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, record_id DESC) = 1
