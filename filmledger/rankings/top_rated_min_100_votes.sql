SELECT rank() OVER (ORDER BY vote_average DESC)::INT AS rank, id, title, vote_average, vote_count
FROM movie_catalog
WHERE vote_count >= 100 AND vote_average IS NOT NULL
ORDER BY rank, id
LIMIT 5
