, c AS (SELECT coalesce(len(genres), 0)::INTEGER AS list_size, count(*) AS n FROM c_movies GROUP BY 1)
SELECT list_size, n, n::DOUBLE / sum(n) OVER () AS share FROM c
