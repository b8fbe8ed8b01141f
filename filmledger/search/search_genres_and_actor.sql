SELECT id, title, release_date, genres, vote_average, vote_count, cast_names
FROM movie_catalog
WHERE contains(genres, 'Science Fiction')
    AND contains(genres, 'Action')
    AND contains(cast_names, 'Dorvan Kelmith')
ORDER BY vote_average DESC NULLS LAST, id
