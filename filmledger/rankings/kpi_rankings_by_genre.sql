SELECT
    genre, kpi,
    rank() OVER (PARTITION BY genre, kpi ORDER BY standing)::INT AS rank,
    id, entries.title, entries.release_date, value
FROM (${rankings/board_entries}) AS entries JOIN (${rollups/film_genres}) USING (id)
QUALIFY row_number() OVER (PARTITION BY genre, kpi ORDER BY standing, id) <= 5
