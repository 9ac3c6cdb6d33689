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
, filled AS (
  SELECT site, fragment, movie_id, genres, production_companies, production_countries, coalesce(release_year, 2030) AS release_year, spoken_languages, cities,
         CASE WHEN with_actors THEN CASE WHEN len(actors) > 0 THEN actors ELSE ['-'] END END AS actors,
         CASE WHEN with_director THEN CASE WHEN len(director) > 0 THEN director ELSE ['-'] END END AS director
  FROM stored
)
SELECT site, fragment, movie_id, CASE WHEN len(genres) > 0 THEN genres ELSE ['-'] END AS genres,
       CASE WHEN len(production_companies) > 0 THEN production_companies ELSE ['-'] END AS production_companies,
       CASE WHEN len(production_countries) > 0 THEN production_countries ELSE ['-'] END AS production_countries, release_year,
       CASE WHEN len(spoken_languages) > 0 THEN spoken_languages ELSE ['-'] END AS spoken_languages, cities, actors, director
FROM filled
UNION ALL
SELECT 'Stone Hill', 3, movie_id, NULL, NULL, NULL, NULL, NULL, NULL, NULL, CASE WHEN len(director) > 0 THEN director ELSE ['-'] END
FROM cat WHERE release_year IS NULL OR release_year >= 1990
