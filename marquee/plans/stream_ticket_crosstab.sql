, t AS (SELECT u.user_location AS location, k.city, k.number_of_tickets FROM c_tickets k JOIN c_users u USING (user_id) WHERE u.user_location IS NOT NULL)
, l AS (SELECT DISTINCT location FROM t)
, d AS (SELECT unnest(['Bay Hollow', 'Lakemoor', 'Stone Hill', 'Coral Point', 'Sea Gate']) AS city)
SELECT l.location, d.city,
       coalesce((SELECT sum(number_of_tickets) FROM t WHERE t.location = l.location AND t.city = d.city), 0)::BIGINT AS total
FROM l, d
