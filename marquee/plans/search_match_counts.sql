, cat AS (SELECT m.genres, m.spoken_languages, m.cities, m.release_year, c.actors, c.director
          FROM c_movies m JOIN c_credits c ON m.movie_id = c.movie_id)
, sig AS (SELECT location, genres, lang, actors, director, cities, from_year, count(*) AS w FROM s GROUP BY ALL)
, mt AS (
  SELECT sig.location, sig.w,
    (SELECT count(*) FROM cat WHERE
        (coalesce(len(sig.genres), 0) = 0 OR coalesce(len(list_intersect(sig.genres, cat.genres)) > 0, false))
    AND (coalesce(len(sig.lang), 0) = 0 OR coalesce(len(list_intersect(sig.lang, cat.spoken_languages)) > 0, false))
    AND (coalesce(len(sig.actors), 0) = 0 OR coalesce(len(list_intersect(sig.actors, cat.actors)) > 0, false))
    AND (coalesce(len(sig.director), 0) = 0 OR coalesce(len(list_intersect(sig.director, cat.director)) > 0, false))
    AND (coalesce(len(sig.cities), 0) = 0 OR coalesce(len(list_intersect(sig.cities, cat.cities)) > 0, false))
    AND (sig.from_year IS NULL OR cat.release_year IS NULL OR cat.release_year >= sig.from_year)) AS matches
  FROM sig
)
SELECT location, sum(w)::BIGINT AS n_searches, sum(CASE WHEN matches > 0 THEN w ELSE 0 END)::BIGINT AS n_answered,
       sum(w * matches)::BIGINT AS n_matches
FROM mt GROUP BY location
