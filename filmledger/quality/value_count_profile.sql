WITH flat AS (
    SELECT
        assessed.belongs_to_collection AS collection_name, assessed.genres,
        assessed.spoken_languages, assessed.production_countries, assessed.production_companies
    FROM raw_movies JOIN (${cleaning/assessed_records}) AS assessed USING (record_id)
)
SELECT
    field,
    row_number() OVER (PARTITION BY field ORDER BY count(*) DESC, value NULLS FIRST)::INT
        AS position,
    value,
    count(*) AS row_count
FROM flat UNPIVOT INCLUDE NULLS (value FOR field IN (COLUMNS(*)))
GROUP BY field, value
QUALIFY position <= 20
