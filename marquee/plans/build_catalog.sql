SELECT m.movie_id, m.genres, m.overview, m.production_companies, m.production_countries, m.release_year,
       m.revenue, m.spoken_languages, m.tagline, m.title, m.cities, c.actors, c.director
FROM c_movies m JOIN c_credits c ON m.movie_id = c.movie_id
