SELECT
    kpi,
    rank() OVER (PARTITION BY kpi ORDER BY standing)::INT AS rank,
    id, title, release_date, value
FROM (${rankings/board_entries})
QUALIFY row_number() OVER (PARTITION BY kpi ORDER BY standing, id) <= 5
