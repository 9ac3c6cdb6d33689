SELECT k.movie_id, (SELECT min(title) FROM c_movies m WHERE m.movie_id = k.movie_id) AS title,
       count(*) AS lines, coalesce(sum(number_of_tickets), 0)::BIGINT AS tickets
FROM c_tickets k WHERE k.movie_id IS NOT NULL GROUP BY k.movie_id
