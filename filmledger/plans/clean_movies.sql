SELECT
    * EXCLUDE (
        record_id, fetched_at, status, backdrop_path, origin_country, non_null_values, is_latest
    )
FROM (${cleaning/assessed_records})
WHERE id IS NOT NULL
    AND is_latest
    AND title IS NOT NULL
    AND non_null_values >= 10
    AND status = 'Released'
