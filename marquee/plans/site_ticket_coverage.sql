, cat AS (SELECT m.movie_id, m.release_year, m.cities FROM c_movies m JOIN c_credits c ON m.movie_id = c.movie_id)
, layout AS (
  SELECT * FROM (VALUES ('Bay Hollow', 2010, ['Bay Hollow', 'Sea Gate', 'Lakemoor']),
                        ('Lakemoor', 1990, ['Lakemoor', 'Bay Hollow']),
                        ('Stone Hill', 1990, ['Sea Gate', 'Stone Hill']),
                        ('Coral Point', 1990, ['Coral Point']),
                        ('Sea Gate', 2010, ['Sea Gate', 'Stone Hill'])) v(site, min_year, site_cities)
)
, stored AS (SELECT DISTINCT l.site, cat.movie_id FROM layout l JOIN cat
             ON (cat.release_year IS NULL OR cat.release_year >= l.min_year) AND coalesce(len(list_intersect(cat.cities, l.site_cities)) > 0, false))
SELECT l.site,
       coalesce((SELECT sum(number_of_tickets) FROM c_tickets k WHERE k.city = l.site), 0)::BIGINT AS tickets,
       coalesce((SELECT sum(number_of_tickets) FROM c_tickets k WHERE k.city = l.site AND k.movie_id IN (SELECT movie_id FROM stored WHERE stored.site = l.site)), 0)::BIGINT AS stored,
       coalesce((SELECT sum(number_of_tickets) FROM c_tickets k WHERE k.city = l.site AND k.movie_id IN (SELECT movie_id FROM stored WHERE stored.site = l.site)), 0)::DOUBLE
         / nullif(coalesce((SELECT sum(number_of_tickets) FROM c_tickets k WHERE k.city = l.site), 0), 0) AS share
FROM layout l
