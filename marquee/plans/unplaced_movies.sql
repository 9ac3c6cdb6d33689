, cat AS (SELECT m.movie_id, m.release_year, m.cities FROM c_movies m JOIN c_credits c ON m.movie_id = c.movie_id)
, layout AS (
  SELECT * FROM (VALUES ('Bay Hollow', 2010, ['Bay Hollow', 'Sea Gate', 'Lakemoor']),
                        ('Lakemoor', 1990, ['Lakemoor', 'Bay Hollow']),
                        ('Stone Hill', 1990, ['Sea Gate', 'Stone Hill']),
                        ('Coral Point', 1990, ['Coral Point']),
                        ('Sea Gate', 2010, ['Sea Gate', 'Stone Hill'])) v(site, min_year, site_cities)
)
, placed AS (SELECT DISTINCT cat.movie_id FROM layout l JOIN cat
  ON (cat.release_year IS NULL OR cat.release_year >= l.min_year) AND coalesce(len(list_intersect(cat.cities, l.site_cities)) > 0, false))
SELECT movie_id, min(release_year) AS release_year,
       CASE WHEN min(release_year) < 1990 THEN 'too_old' ELSE 'no_city' END AS reason
FROM cat WHERE movie_id NOT IN (SELECT movie_id FROM placed) GROUP BY movie_id
