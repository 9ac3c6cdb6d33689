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
, every AS (
  SELECT site, movie_id, release_year, genres, production_companies, production_countries, spoken_languages, cities,
         CASE WHEN with_actors THEN actors END AS actors, CASE WHEN with_director THEN director END AS director FROM stored
  UNION ALL SELECT NULL, movie_id, NULL, NULL, NULL, NULL, NULL, NULL, NULL, director FROM cat WHERE release_year IS NULL OR release_year >= 1990
)
SELECT movie_id, coalesce(list_sort(list(DISTINCT site) FILTER (WHERE site IS NOT NULL)), []) AS sites, min(release_year) AS release_year,
       list_sort(list_distinct(flatten(list(genres) FILTER (WHERE genres IS NOT NULL)))) AS genres,
       list_sort(list_distinct(flatten(list(production_companies) FILTER (WHERE production_companies IS NOT NULL)))) AS production_companies,
       list_sort(list_distinct(flatten(list(production_countries) FILTER (WHERE production_countries IS NOT NULL)))) AS production_countries,
       list_sort(list_distinct(flatten(list(spoken_languages) FILTER (WHERE spoken_languages IS NOT NULL)))) AS spoken_languages,
       list_sort(list_distinct(flatten(list(cities) FILTER (WHERE cities IS NOT NULL)))) AS cities,
       list_sort(list_distinct(flatten(list(actors) FILTER (WHERE actors IS NOT NULL)))) AS actors,
       list_sort(list_distinct(flatten(list(director) FILTER (WHERE director IS NOT NULL)))) AS director
FROM every GROUP BY movie_id
