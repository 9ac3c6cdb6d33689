, m AS (SELECT location, unnest(CASE WHEN len(genres) > 0 THEN genres ELSE [NULL] END) AS term FROM s)
SELECT location, term, count(*) AS n FROM m GROUP BY location, term
