SELECT id, title, release_date, runtime, vote_average, director, cast_names
FROM movie_catalog
WHERE contains(cast_names, 'Ilvane Torquess') AND contains(director, 'Quillon Brazmere')
ORDER BY runtime NULLS FIRST, id
