SELECT 'ticket_unknown_user' AS check_name, count(*) AS n FROM c_tickets WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM c_users WHERE user_id IS NOT NULL)
UNION ALL SELECT 'ticket_unknown_movie', count(*) FROM c_tickets WHERE movie_id IS NOT NULL AND movie_id NOT IN (SELECT movie_id FROM c_movies WHERE movie_id IS NOT NULL)
UNION ALL SELECT 'search_bad_user_id', count(*) FROM c_searches WHERE user_id IS NULL
UNION ALL SELECT 'search_unknown_user', count(*) FROM c_searches WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM c_users WHERE user_id IS NOT NULL)
UNION ALL SELECT 'credit_unknown_movie', count(*) FROM c_credits WHERE movie_id IS NOT NULL AND movie_id NOT IN (SELECT movie_id FROM c_movies WHERE movie_id IS NOT NULL)
UNION ALL SELECT 'credit_bad_id', count(*) FROM c_credits WHERE movie_id IS NULL
UNION ALL SELECT 'movie_without_credits', count(*) FROM c_movies WHERE movie_id IS NOT NULL AND movie_id NOT IN (SELECT movie_id FROM c_credits WHERE movie_id IS NOT NULL)
