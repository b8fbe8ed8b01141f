SELECT
    search_id, sort_by, id, title, vote_average, runtime,
    (genre_a IS NULL OR list_contains(string_split(genres, '|'), genre_a))
        AND (genre_b IS NULL OR list_contains(string_split(genres, '|'), genre_b))
        AND (actor IS NULL OR list_contains(string_split(cast_names, '|'), actor))
        AND (
            searches.director IS NULL
            OR list_contains(string_split(films.director, '|'), searches.director)
        ) AS by_whole_names
FROM saved_searches AS searches
JOIN movie_catalog AS films
    ON (genre_a IS NULL OR contains(genres, genre_a))
    AND (genre_b IS NULL OR contains(genres, genre_b))
    AND (actor IS NULL OR contains(cast_names, actor))
    AND (searches.director IS NULL OR contains(films.director, searches.director))
