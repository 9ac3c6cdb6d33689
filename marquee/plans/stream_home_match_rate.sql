, f AS (
  SELECT location,
         coalesce(list_contains(cities, location) OR (location = 'Bridge Farm' AND list_contains(cities, 'Lakemoor')), false) AS hit
  FROM s
)
SELECT location, count(*) FILTER (WHERE hit) AS n_match, count(*) AS n,
       (count(*) FILTER (WHERE hit))::DOUBLE / count(*) AS share
FROM f GROUP BY location
