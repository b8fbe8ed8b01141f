WITH dated AS (SELECT * FROM movie_catalog WHERE release_date IS NOT NULL),
credits AS (
    SELECT DISTINCT * FROM (
        SELECT
            id, release_date, revenue_musd, true AS directs,
            trim(unnest(string_split(director, '|')), ' ') AS person
        FROM dated
        UNION ALL
        SELECT id, release_date, revenue_musd, false, trim(unnest(string_split(cast_names, '|')), ' ')
        FROM dated
    )
    WHERE person <> ''
),
records AS (
    SELECT own.id, own.directs, count(other.id) AS earlier, avg(other.revenue_musd) AS record
    FROM credits AS own
    LEFT JOIN credits AS other
        ON other.person = own.person
        AND other.directs = own.directs
        AND other.release_date < own.release_date
    GROUP BY own.id, own.directs, own.person
)
SELECT
    id,
    release_date,
    coalesce(sum(earlier) FILTER (directs), 0)::BIGINT AS director_prior_films,
    count(*) FILTER (directs AND earlier = 0) AS debut_directors,
    avg(record) FILTER (directs) AS director_record_musd,
    coalesce(sum(earlier) FILTER (NOT directs), 0)::BIGINT AS cast_prior_films,
    count(*) FILTER (NOT directs AND earlier = 0) AS debut_actors,
    avg(record) FILTER (NOT directs) AS cast_record_musd
FROM dated LEFT JOIN records USING (id)
GROUP BY id, release_date
