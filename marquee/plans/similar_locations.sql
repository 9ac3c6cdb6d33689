, m AS (SELECT location, unnest(genres) AS term FROM s)
, c AS (SELECT location, term, count(*) AS n FROM m WHERE term IS NOT NULL GROUP BY location, term)
, l AS (SELECT DISTINCT location FROM s)
, nrm AS (SELECT location, sqrt(sum(n * n)) AS norm FROM c GROUP BY location)
, dots AS (SELECT a.location AS la, b.location AS lb, sum(a.n * b.n) AS dot FROM c a JOIN c b ON a.term = b.term GROUP BY 1, 2)
SELECT a.location AS location_a, b.location AS location_b,
       CASE WHEN na.norm > 0 AND nb.norm > 0 THEN coalesce(dots.dot, 0)::DOUBLE / (na.norm * nb.norm) END AS similarity
FROM l a JOIN l b ON a.location < b.location
LEFT JOIN nrm na ON na.location = a.location LEFT JOIN nrm nb ON nb.location = b.location
LEFT JOIN dots ON dots.la = a.location AND dots.lb = b.location
