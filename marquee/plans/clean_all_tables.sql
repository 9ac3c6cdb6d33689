SELECT 'users' AS table_name, count(*) AS n_rows FROM users
UNION ALL SELECT 'tickets', count(*) FROM tickets
UNION ALL SELECT 'credits', count(*) FROM raw_credits
UNION ALL SELECT 'searches', count(*) FROM searches
UNION ALL SELECT 'movies', count(*) FROM movies
