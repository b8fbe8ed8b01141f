WITH counted AS (
    SELECT
        original_language,
        coalesce(len(cast_raw), 0) + coalesce(len(crew_raw), 0) AS entries,
        coalesce(len([1 FOR entry IN cast_raw IF trim(entry.name, ' ') <> '']), 0) AS actors,
        coalesce(len([1 FOR entry IN crew_raw IF trim(entry.name, ' ') <> '']), 0) AS crew,
        coalesce(
            len([1 FOR one IN crew_raw IF trim(one.name, ' ') <> '' AND one.job = 'Director']),
            0
        ) AS directors
    FROM (${ingestion/current_films})
)
SELECT
    original_language,
    count(*) AS films,
    count(*) FILTER (actors = 0) AS without_cast,
    count(*) FILTER (directors = 0) AS without_director,
    sum(entries)::BIGINT AS credits,
    sum(entries - actors - crew)::BIGINT AS unnamed_credits,
    sum(actors + crew) / nullif(sum(entries), 0) AS named_share
FROM counted
GROUP BY original_language
