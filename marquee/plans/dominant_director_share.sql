, m AS (SELECT location, unnest(CASE WHEN len(director) > 0 THEN director ELSE [NULL] END) AS term FROM s)
, c AS (SELECT location, term, count(*) AS n FROM m GROUP BY location, term HAVING count(*) > 10)
, t AS (SELECT location, count(*) AS n_rows FROM s GROUP BY location)
, r AS (SELECT c.*, t.n_rows, row_number() OVER (PARTITION BY c.location ORDER BY n DESC, term ASC NULLS LAST) AS rk FROM c JOIN t USING (location))
SELECT location, term, n, n_rows, n::DOUBLE / n_rows AS share, 1 - n::DOUBLE / n_rows AS other_share FROM r WHERE rk = 1
