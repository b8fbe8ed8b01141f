SELECT * FROM (${plans/clean_movies})
