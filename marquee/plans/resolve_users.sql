, known AS (SELECT unnest(['Bay Hollow', 'Lakemoor', 'Stone Hill', 'Coral Point', 'Sea Gate', 'Bridge Farm']) AS location)
, meant AS (
  SELECT u.user_id, k.location FROM c_users u
  LEFT JOIN known k ON lower(k.location) = lower(trim(regexp_replace(u.user_location, '[ \t\r\n]+', ' ', 'g')))
)
SELECT user_id, CASE WHEN count(DISTINCT location) = 1 THEN min(location) END AS location,
       CASE count(DISTINCT location) WHEN 0 THEN 'unknown' WHEN 1 THEN 'resolved' ELSE 'conflict' END AS status, count(*) AS n_records
FROM meant GROUP BY user_id
