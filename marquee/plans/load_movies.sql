SELECT * FROM c_movies
