SELECT movie_id, count(*) AS n_rows, count(DISTINCT {'a': actors, 'd': director}) AS n_versions
FROM c_credits WHERE movie_id IS NOT NULL GROUP BY movie_id HAVING count(*) > 1
