, m AS (SELECT location, unnest(CASE WHEN len(genres) > 0 THEN genres ELSE [NULL] END) AS term FROM s)
, c AS (SELECT location, term, count(*) AS n FROM m GROUP BY location, term)
SELECT location, term, n, n::DOUBLE / sum(n) OVER (PARTITION BY location) AS share FROM c
