, r AS (
  SELECT movie_id AS raw_movie_id,
    CASE
      WHEN NOT coalesce(regexp_full_match(trim(movie_id), '[+-]?[0-9]+'), false) THEN 'bad_id'
      WHEN (genres IS NOT NULL AND trim(genres) NOT LIKE '[%]')
        OR (production_companies IS NOT NULL AND trim(production_companies) NOT LIKE '[%]')
        OR (production_countries IS NOT NULL AND trim(production_countries) NOT LIKE '[%]')
        OR (spoken_languages IS NOT NULL AND trim(spoken_languages) NOT LIKE '[%]')
        OR (cities IS NOT NULL AND trim(cities) NOT LIKE '[%]') THEN 'bad_list'
      WHEN release_date IS NOT NULL AND NOT regexp_full_match(CASE WHEN contains(release_date, '-') THEN left(release_date, 4) ELSE right(release_date, 4) END, '[0-9]{4}') THEN 'bad_date'
      WHEN revenue IS NOT NULL AND NOT regexp_full_match(trim(revenue), '[+-]?[0-9]+') THEN 'bad_revenue'
    END AS reason
  FROM movies
)
SELECT raw_movie_id, reason FROM r WHERE reason IS NOT NULL
