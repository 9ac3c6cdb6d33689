SELECT m.movie_id, m.title, m.release_year
FROM c_movies m JOIN c_credits c ON m.movie_id = c.movie_id
ORDER BY m.movie_id, m.title NULLS LAST, m.release_year NULLS LAST
LIMIT 20
