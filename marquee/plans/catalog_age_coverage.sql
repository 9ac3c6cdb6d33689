, y AS (SELECT location, min(from_year) AS min_year FROM s GROUP BY location)
SELECT y.location, y.min_year,
       (SELECT count(*) FROM c_movies WHERE release_year < y.min_year) AS n_older,
       (SELECT count(*) FROM c_movies) - (SELECT count(*) FROM c_movies WHERE release_year < y.min_year) AS n_rest,
       (SELECT count(*) FROM c_movies) AS n_total
FROM y WHERE y.min_year IS NOT NULL
