, base AS (
  SELECT location, count(*) AS n_searches,
         (count(*) FILTER (WHERE coalesce(list_contains(cities, location) OR (location = 'Bridge Farm' AND list_contains(cities, 'Lakemoor')), false)))::DOUBLE / count(*) AS home_share,
         min(from_year) AS min_year,
         (count(*) FILTER (WHERE coalesce(lang = ['English'], false)))::DOUBLE / count(*) AS english_only_share
  FROM s GROUP BY location
), m AS (SELECT location, unnest(CASE WHEN len(genres) > 0 THEN genres ELSE [NULL] END) AS term FROM s)
, c AS (SELECT location, term, count(*) AS n FROM m GROUP BY location, term)
, sh AS (SELECT location, term, n::DOUBLE / sum(n) OVER (PARTITION BY location) AS share,
                row_number() OVER (PARTITION BY location ORDER BY n DESC, term ASC NULLS LAST) AS rk FROM c)
SELECT base.location, n_searches, home_share, min_year, english_only_share, sh.term AS top_genre, sh.share AS top_genre_share
FROM base LEFT JOIN sh ON sh.location = base.location AND sh.rk = 1
