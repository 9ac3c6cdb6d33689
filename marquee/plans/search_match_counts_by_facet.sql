, cat AS (SELECT m.genres, m.spoken_languages, m.cities, m.release_year, c.actors, c.director FROM c_movies m JOIN c_credits c ON m.movie_id = c.movie_id)
, asked AS (
  SELECT location, 'genres' AS facet, genres AS wanted FROM s UNION ALL SELECT location, 'lang', lang FROM s
  UNION ALL SELECT location, 'actors', actors FROM s UNION ALL SELECT location, 'director', director FROM s
  UNION ALL SELECT location, 'cities', cities FROM s
)
, terms AS (
  SELECT 'genres' AS facet, list_distinct(flatten(list(genres))) AS every FROM cat UNION ALL SELECT 'lang', list_distinct(flatten(list(spoken_languages))) FROM cat
  UNION ALL SELECT 'actors', list_distinct(flatten(list(actors))) FROM cat UNION ALL SELECT 'director', list_distinct(flatten(list(director))) FROM cat
  UNION ALL SELECT 'cities', list_distinct(flatten(list(cities))) FROM cat
)
SELECT location, facet, count(*) AS n_searches, count(*) FILTER (WHERE len(wanted) > 0) AS n_asking,
       count(*) FILTER (WHERE CASE WHEN coalesce(len(wanted), 0) = 0 THEN (SELECT count(*) > 0 FROM cat) ELSE list_has_any(wanted, every) END) AS n_answered
FROM asked JOIN terms USING (facet) GROUP BY location, facet
UNION ALL
SELECT location, 'from_year', count(*), count(from_year),
       count(*) FILTER (WHERE CASE WHEN from_year IS NULL THEN (SELECT count(*) > 0 FROM cat)
                                   ELSE from_year <= (SELECT max(coalesce(release_year, 9999999)) FROM cat) END)
FROM s GROUP BY location
