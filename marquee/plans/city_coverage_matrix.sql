, d AS (SELECT unnest(['Bay Hollow', 'Lakemoor', 'Stone Hill', 'Coral Point', 'Sea Gate']) AS city)
, l AS (SELECT DISTINCT location FROM s)
, seen AS (SELECT DISTINCT location, unnest(cities) AS city FROM s)
SELECT l.location, d.city,
       CASE WHEN EXISTS (SELECT 1 FROM seen WHERE seen.location = l.location AND seen.city = d.city) THEN 1 ELSE 0 END AS seen
FROM l, d
