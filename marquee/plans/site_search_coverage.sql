, cat AS (SELECT m.genres, m.spoken_languages, m.cities, m.release_year, c.actors, c.director
          FROM c_movies m JOIN c_credits c ON m.movie_id = c.movie_id)
, layout AS (
  SELECT * FROM (VALUES ('Bay Hollow', 2010, ['Bay Hollow', 'Sea Gate', 'Lakemoor']),
                        ('Lakemoor', 1990, ['Lakemoor', 'Bay Hollow']),
                        ('Stone Hill', 1990, ['Sea Gate', 'Stone Hill']),
                        ('Coral Point', 1990, ['Coral Point']),
                        ('Sea Gate', 2010, ['Sea Gate', 'Stone Hill'])) v(site, min_year, site_cities)
)
, stored AS (SELECT l.site, cat.* FROM layout l JOIN cat
  ON (cat.release_year IS NULL OR cat.release_year >= l.min_year) AND coalesce(len(list_intersect(cat.cities, l.site_cities)) > 0, false))
, sig AS (SELECT location, CASE WHEN location = 'Bridge Farm' THEN 'Lakemoor' ELSE location END AS site,
                 genres, lang, actors, director, cities, from_year, count(*) AS w FROM s GROUP BY ALL)
, mt AS (
  SELECT sig.location, sig.site, sig.w,
    EXISTS (SELECT 1 FROM stored cat WHERE cat.site = sig.site AND
        (coalesce(len(sig.genres), 0) = 0 OR coalesce(len(list_intersect(sig.genres, cat.genres)) > 0, false))
    AND (coalesce(len(sig.lang), 0) = 0 OR coalesce(len(list_intersect(sig.lang, cat.spoken_languages)) > 0, false))
    AND (coalesce(len(sig.actors), 0) = 0 OR coalesce(len(list_intersect(sig.actors, cat.actors)) > 0, false))
    AND (coalesce(len(sig.director), 0) = 0 OR coalesce(len(list_intersect(sig.director, cat.director)) > 0, false))
    AND (coalesce(len(sig.cities), 0) = 0 OR coalesce(len(list_intersect(sig.cities, cat.cities)) > 0, false))
    AND (sig.from_year IS NULL OR cat.release_year IS NULL OR cat.release_year >= sig.from_year)) AS hit
  FROM sig WHERE sig.site IN (SELECT site FROM layout)
)
SELECT location, site, sum(w)::BIGINT AS n_searches, sum(CASE WHEN hit THEN w ELSE 0 END)::BIGINT AS n_answered,
       sum(CASE WHEN hit THEN w ELSE 0 END)::DOUBLE / sum(w) AS share
FROM mt GROUP BY location, site
