, own AS (SELECT CASE location WHEN 'Bridge Farm' THEN 'Lakemoor' ELSE location END AS site, * FROM s)
, found AS (
  SELECT site, min(from_year) AS min_year,
         list_sort(list_filter(['Bay Hollow', 'Lakemoor', 'Stone Hill', 'Coral Point', 'Sea Gate'], lambda c: list_contains(flatten(list(cities) FILTER (WHERE cities IS NOT NULL)), c))) AS cities,
         count(*) FILTER (WHERE len(actors) > 0) * 10 >= count(*) AS actors, count(*) FILTER (WHERE len(director) > 0) * 10 >= count(*) AS director
  FROM own GROUP BY site
)
, cat AS (SELECT m.movie_id, m.release_year, m.cities, m.spoken_languages, c.actors, c.director FROM c_movies m JOIN c_credits c ON m.movie_id = c.movie_id)
SELECT f.site, CASE WHEN coalesce(list_contains(cat.spoken_languages, 'English'), false) THEN 2 ELSE 1 END AS fragment, cat.movie_id,
       CASE WHEN f.actors THEN cat.actors END AS actors, CASE WHEN f.director THEN cat.director END AS director
FROM found f JOIN cat ON (cat.release_year IS NULL OR f.min_year IS NULL OR cat.release_year >= f.min_year) AND coalesce(len(list_intersect(cat.cities, f.cities)) > 0, false)
WHERE f.site IN ('Bay Hollow', 'Lakemoor', 'Stone Hill', 'Coral Point', 'Sea Gate')
UNION ALL
SELECT f.site, 3, cat.movie_id, NULL, cat.director FROM found f JOIN cat ON cat.release_year IS NULL OR f.min_year IS NULL OR cat.release_year >= f.min_year
WHERE f.site = 'Stone Hill'
