, g AS (SELECT DISTINCT movie_id, unnest(genres) AS genre FROM c_movies WHERE movie_id IS NOT NULL)
, t AS (SELECT u.user_location AS location, g.genre, sum(coalesce(k.number_of_tickets, 0)) AS tickets
        FROM c_tickets k JOIN c_users u USING (user_id) JOIN g ON g.movie_id = k.movie_id
        WHERE u.user_location IS NOT NULL AND g.genre IS NOT NULL GROUP BY 1, 2)
SELECT location, genre, tickets::BIGINT AS tickets, tickets::DOUBLE / nullif(sum(tickets) OVER (PARTITION BY location), 0) AS share FROM t
