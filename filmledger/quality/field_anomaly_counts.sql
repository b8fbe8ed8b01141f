WITH cells AS (
    SELECT field, value, json_type(value) AS kind, value ->> '$' AS text
    FROM (SELECT to_json(COLUMNS(* EXCLUDE (record_id, fetched_at))) FROM raw_movies)
    UNPIVOT INCLUDE NULLS (value FOR field IN (COLUMNS(*)))
), judged AS (
    SELECT
        field,
        coalesce(kind, 'NULL') = 'NULL' AS is_null,
        CASE kind
            WHEN 'VARCHAR' THEN trim(text, ' ') = ''
            WHEN 'ARRAY' THEN json_array_length(value) = 0
            ELSE try_cast(text AS DOUBLE) = 0
        END AS is_empty,
        CASE
            WHEN field = 'vote_average' THEN try_cast(text AS DOUBLE) NOT BETWEEN 0 AND 10
            WHEN field = 'release_date' THEN try_cast(text AS DATE)::VARCHAR IS DISTINCT FROM text
            WHEN field IN ('overview', 'tagline')
                THEN trim(text, ' ') IN ('No Data', 'N/A', 'n/a', 'NA', 'None', 'none')
            WHEN field = 'origin_country'
                THEN list_count(value ->> '$[*]') < json_array_length(value)
            WHEN kind = 'ARRAY' THEN list_count(value ->> '$[*].name') < json_array_length(value)
            WHEN kind = 'OBJECT' THEN (value ->> 'name') IS NULL
            WHEN kind <> 'VARCHAR' THEN try_cast(text AS DOUBLE) < 0
        END AS is_odd
    FROM cells
), fields AS (
    SELECT column_name AS field
    FROM (DESCRIBE SELECT * EXCLUDE (record_id, fetched_at) FROM raw_movies)
)
SELECT
    field,
    count(is_null) AS total_rows,
    count(*) FILTER (is_null) AS null_rows,
    count(*) FILTER (is_empty) AS empty_rows,
    count(*) FILTER (is_odd AND is_empty IS NOT true) AS odd_rows
FROM fields LEFT JOIN judged USING (field)
GROUP BY field
