-- Each distinct raw record in the catalogue's columns, with what decides whether it is kept.
WITH converted AS (
    SELECT DISTINCT
        record_id,
        fetched_at,
        id,
        title,
        CASE
            WHEN trim(tagline, ' ') NOT IN ('', 'No Data', 'N/A', 'n/a', 'NA', 'None', 'none')
            THEN tagline
        END AS tagline,
        CASE
            WHEN regexp_full_match(release_date, '\d{4}(-\d\d(-\d\d([ T].*)?)?)?')
            THEN try_cast(left(release_date || '-01-01', 10) AS DATE)
        END AS release_date,
        array_to_string([entry.name FOR entry IN genres IF entry.name IS NOT NULL], '|') AS genres,
        belongs_to_collection.name AS belongs_to_collection,
        original_language,
        round(nullif(budget, 0) * 0.000001, 2)::DOUBLE AS budget_musd,
        round(nullif(revenue, 0) * 0.000001, 2)::DOUBLE AS revenue_musd,
        array_to_string(
            [entry.name FOR entry IN production_companies IF entry.name IS NOT NULL], '|'
        ) AS production_companies,
        array_to_string(
            [entry.name FOR entry IN production_countries IF entry.name IS NOT NULL], '|'
        ) AS production_countries,
        vote_count,
        if(vote_count = 0, NULL, vote_average) AS vote_average,
        popularity,
        nullif(runtime, 0) AS runtime,
        CASE
            WHEN trim(overview, ' ') NOT IN ('', 'No Data', 'N/A', 'n/a', 'NA', 'None', 'none')
            THEN overview
        END AS overview,
        array_to_string(
            [entry.english_name FOR entry IN spoken_languages IF entry.english_name IS NOT NULL],
            '|'
        ) AS spoken_languages,
        poster_path,
        array_to_string(
            [entry.name FOR entry IN cast_raw IF entry.name IS NOT NULL], '|'
        ) AS cast_names,
        len(cast_raw)::INT AS cast_size,
        array_to_string(
            [entry.name FOR entry IN crew_raw IF entry.job = 'Director' AND entry.name IS NOT NULL],
            '|'
        ) AS director,
        len(crew_raw)::INT AS crew_size,
        status,
        backdrop_path,
        origin_country
    FROM raw_movies
), known AS (
    SELECT record_id, (COLUMNS(* EXCLUDE (record_id, fetched_at)) IS NOT NULL)::INT FROM converted
), counted AS (
    SELECT record_id, list_sum([*COLUMNS(* EXCLUDE (record_id))])::INT AS non_null_values FROM known
)
SELECT
    *,
    row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, record_id DESC) = 1 AS is_latest
FROM converted JOIN counted USING (record_id)
