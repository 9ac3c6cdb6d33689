SELECT movie_id, title, release_year FROM c_movies
WHERE release_year = (SELECT min(release_year) FROM c_movies)
