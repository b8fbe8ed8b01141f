WITH earners AS (
    SELECT
        *,
        year(release_date)::INT AS release_year,
        sum(revenue_musd) OVER (PARTITION BY year(release_date)) AS box_office
    FROM movie_catalog
    WHERE release_date IS NOT NULL AND revenue_musd > 0
), productions AS (
    SELECT DISTINCT
        id, release_year, box_office, revenue_musd::DECIMAL(18, 2) AS revenue,
        trim(unnest(string_split(production_companies, '|')), ' ') AS company
    FROM earners
)
SELECT
    release_year,
    row_number() OVER (PARTITION BY release_year ORDER BY sum(revenue) DESC, company)::INT
        AS position,
    company,
    count(*) AS films,
    sum(revenue)::DOUBLE AS revenue_musd,
    sum(revenue) / max(box_office) AS revenue_share
FROM productions
WHERE company <> ''
GROUP BY release_year, company
QUALIFY position <= 5
