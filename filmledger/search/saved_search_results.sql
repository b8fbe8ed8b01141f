SELECT
    search_id,
    if(
        sort_by = 'runtime',
        row_number() OVER (PARTITION BY search_id ORDER BY runtime NULLS FIRST, id),
        row_number() OVER (PARTITION BY search_id ORDER BY vote_average DESC NULLS LAST, id)
    )::INT AS position,
    id, title, vote_average, runtime,
    count(*) OVER (PARTITION BY search_id) AS matches
FROM (${search/saved_search_matches})
QUALIFY position <= 20
