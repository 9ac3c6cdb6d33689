, cat AS (SELECT m.movie_id, m.release_year, m.cities, m.spoken_languages FROM c_movies m JOIN c_credits c ON m.movie_id = c.movie_id)
SELECT 'Stone Hill' AS site, CASE WHEN coalesce(list_contains(spoken_languages, 'English'), false) THEN 2 ELSE 1 END AS fragment, movie_id
FROM cat WHERE (release_year IS NULL OR release_year >= 1990) AND coalesce(len(list_intersect(cities, ['Sea Gate', 'Stone Hill'])) > 0, false)
UNION ALL
SELECT 'Stone Hill', 3, movie_id FROM cat WHERE release_year IS NULL OR release_year >= 1990
