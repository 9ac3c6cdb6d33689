, a AS (SELECT 'actors' AS facet, unnest(actors) AS term FROM c_searches
        UNION ALL SELECT 'director', unnest(director) FROM c_searches)
, k AS (SELECT DISTINCT 'actors' AS facet, unnest(actors) AS term FROM c_credits
        UNION SELECT DISTINCT 'director', unnest(director) FROM c_credits)
SELECT a.facet, a.term, count(*) AS n FROM a
WHERE a.term IS NOT NULL AND NOT EXISTS (SELECT 1 FROM k WHERE k.facet = a.facet AND k.term = a.term)
GROUP BY a.facet, a.term
