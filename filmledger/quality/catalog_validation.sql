WITH tagged AS (
    SELECT *, [trim(tag, ' ') FOR tag IN string_split(genres, '|') IF trim(tag, ' ') <> ''] AS tags
    FROM movie_catalog
), checked AS (
    SELECT
        id,
        title,
        trim(title, ' ') = '' AS blank_title,
        budget_musd < 0 OR revenue_musd < 0 AS negative_money,
        budget_musd = 0 AS zero_budget,
        runtime <= 0 AS bad_runtime,
        vote_average < 0 OR vote_average > 10 AS rating_out_of_range,
        vote_average IS NOT NULL AND (vote_count IS NULL OR vote_count <= 0)
            AS rating_without_votes,
        release_date IS NULL AS no_release_date,
        cast_size <> if(cast_names = '', 0, len(string_split(cast_names, '|')))
            AS cast_size_mismatch,
        len(tags) > list_unique(tags) AS repeated_genre
    FROM tagged
)
SELECT id, rule, title
FROM checked UNPIVOT (broken FOR rule IN (COLUMNS(* EXCLUDE (id, title))))
WHERE broken
