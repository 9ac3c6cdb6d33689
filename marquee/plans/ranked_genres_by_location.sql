, m AS (SELECT location, unnest(CASE WHEN len(genres) > 0 THEN genres ELSE [NULL] END) AS term FROM s)
, c AS (SELECT location, term, count(*) AS n FROM m GROUP BY location, term)
SELECT location, (row_number() OVER (PARTITION BY location ORDER BY n DESC, term ASC NULLS LAST))::INTEGER AS rank, term, n FROM c
