, d AS (SELECT actor, count(*) AS n_searches FROM (SELECT unnest(list_distinct(actors)) AS actor FROM c_searches) WHERE actor IS NOT NULL GROUP BY actor)
, m AS (SELECT actor, count(DISTINCT movie_id) AS n_movies FROM (SELECT movie_id, unnest(actors) AS actor FROM c_credits) WHERE actor IS NOT NULL GROUP BY actor)
SELECT coalesce(d.actor, m.actor) AS actor, coalesce(n_searches, 0) AS n_searches, coalesce(n_movies, 0) AS n_movies
FROM d FULL JOIN m ON d.actor = m.actor
