, residents AS (SELECT DISTINCT user_id, user_location AS location FROM c_users WHERE user_location IS NOT NULL)
, searched AS (SELECT DISTINCT user_id, unnest(genres) AS genre FROM c_searches)
, bought AS (
  SELECT DISTINCT t.user_id, g.genre FROM c_tickets t
  JOIN (SELECT DISTINCT movie_id, unnest(genres) AS genre FROM c_movies) g USING (movie_id) WHERE t.number_of_tickets > 0
)
, pairs AS (SELECT * FROM searched UNION SELECT * FROM bought)
SELECT r.location, p.genre, (SELECT count(*) FROM residents x WHERE x.location = r.location) AS n_users,
       count(*) FILTER (WHERE (p.user_id, p.genre) IN (SELECT (user_id, genre) FROM searched)) AS n_searched,
       count(*) FILTER (WHERE (p.user_id, p.genre) IN (SELECT (user_id, genre) FROM bought)) AS n_bought,
       count(*) FILTER (WHERE (p.user_id, p.genre) IN (SELECT (user_id, genre) FROM searched) AND (p.user_id, p.genre) IN (SELECT (user_id, genre) FROM bought)) AS n_both
FROM pairs p JOIN residents r USING (user_id) WHERE p.genre IS NOT NULL GROUP BY r.location, p.genre
