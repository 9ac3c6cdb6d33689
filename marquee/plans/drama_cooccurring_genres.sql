, f AS (SELECT * FROM s WHERE coalesce(len(genres), 0) = 3 AND coalesce(list_contains(genres, 'Drama'), false))
, t AS (SELECT location, unnest(genres) AS term FROM f)
SELECT location, count(*) AS n_searches,
       (SELECT count(DISTINCT term) FROM t WHERE t.location = f.location) AS n_terms
FROM f GROUP BY location
