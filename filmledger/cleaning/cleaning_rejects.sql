SELECT
    record_id, id, title, status,
    CASE
        WHEN id IS NULL THEN 'null_id'
        WHEN NOT is_latest THEN 'superseded'
        WHEN title IS NULL THEN 'null_title'
        WHEN non_null_values < 10 THEN 'too_sparse'
        WHEN status IS DISTINCT FROM 'Released' THEN 'not_released'
    END AS reason,
    non_null_values
FROM (${cleaning/assessed_records})
WHERE reason IS NOT NULL
