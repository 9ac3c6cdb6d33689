, cat AS (SELECT m.*, c.actors, c.director FROM c_movies m JOIN c_credits c ON m.movie_id = c.movie_id)
, layout AS (
  SELECT * FROM (VALUES ('Bay Hollow', 2010, ['Bay Hollow', 'Sea Gate', 'Lakemoor'], true, true),
                        ('Lakemoor', 1990, ['Lakemoor', 'Bay Hollow'], true, false),
                        ('Stone Hill', 1990, ['Sea Gate', 'Stone Hill'], true, false),
                        ('Coral Point', 1990, ['Coral Point'], false, false),
                        ('Sea Gate', 2010, ['Sea Gate', 'Stone Hill'], true, false)) v(site, min_year, site_cities, with_actors, with_director)
)
, stored AS (
  SELECT l.*, cat.*, CASE WHEN coalesce(list_contains(cat.spoken_languages, 'English'), false) THEN 2 ELSE 1 END AS fragment
  FROM layout l JOIN cat ON (cat.release_year IS NULL OR cat.release_year >= l.min_year) AND coalesce(len(list_intersect(cat.cities, l.site_cities)) > 0, false)
)
, sold AS (
  SELECT city AS site, movie_id, coalesce(sum(number_of_tickets), 0) AS tickets FROM c_tickets
  WHERE city IN (SELECT site FROM layout) AND movie_id IN (SELECT movie_id FROM cat) GROUP BY ALL
)
, ranked AS (
  SELECT *, row_number() OVER w AS rank, sum(tickets) OVER w - tickets AS before, sum(tickets) OVER (PARTITION BY site) AS total
  FROM sold WINDOW w AS (PARTITION BY site ORDER BY tickets DESC, movie_id ROWS UNBOUNDED PRECEDING)
)
SELECT site, rank, movie_id, tickets::BIGINT AS tickets, (site, movie_id) IN (SELECT (site, movie_id) FROM stored) AS stored
FROM ranked WHERE total > 0 AND before * 100 < total * 90
