SELECT u.user_id, min(u.user_location) AS location,
       (SELECT count(*) FROM c_searches s2 WHERE s2.user_id = u.user_id) AS n_searches,
       (SELECT count(*) FROM c_tickets k WHERE k.user_id = u.user_id) AS n_lines,
       coalesce((SELECT sum(number_of_tickets) FROM c_tickets k WHERE k.user_id = u.user_id), 0)::BIGINT AS tickets
FROM c_users u GROUP BY u.user_id
