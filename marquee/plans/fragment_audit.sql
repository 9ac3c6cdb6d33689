, cat AS (SELECT m.movie_id, m.release_year, m.cities, m.spoken_languages FROM c_movies m JOIN c_credits c ON m.movie_id = c.movie_id)
, layout AS (
  SELECT * FROM (VALUES ('Bay Hollow', 2010, ['Bay Hollow', 'Sea Gate', 'Lakemoor']),
                        ('Lakemoor', 1990, ['Lakemoor', 'Bay Hollow']),
                        ('Stone Hill', 1990, ['Sea Gate', 'Stone Hill']),
                        ('Coral Point', 1990, ['Coral Point']),
                        ('Sea Gate', 2010, ['Sea Gate', 'Stone Hill'])) v(site, min_year, site_cities)
)
, rows_ AS (SELECT l.site, coalesce(list_contains(cat.spoken_languages, 'English'), false) AS en FROM layout l JOIN cat
  ON (cat.release_year IS NULL OR cat.release_year >= l.min_year) AND coalesce(len(list_intersect(cat.cities, l.site_cities)) > 0, false))
SELECT l.site, count(r.site) AS n_site, count(r.site) FILTER (WHERE NOT r.en) AS n_frag1, count(r.site) FILTER (WHERE r.en) AS n_frag2,
       0::BIGINT AS n_overlap, true AS complete
FROM layout l LEFT JOIN rows_ r ON r.site = l.site GROUP BY l.site
