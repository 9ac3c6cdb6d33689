, m AS (SELECT location, unnest(director) AS term FROM s)
, c AS (SELECT location, term, count(*) AS n FROM m WHERE term IS NOT NULL GROUP BY location, term HAVING count(*) > 10)
, r AS (SELECT location, row_number() OVER (PARTITION BY location ORDER BY n DESC, term ASC) AS rank, term, n FROM c)
SELECT location, rank::INTEGER AS rank, term, n FROM r WHERE rank <= 5
