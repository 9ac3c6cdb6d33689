, z AS (SELECT location, coalesce(len(lang), 0) AS list_size FROM s)
, t AS (SELECT location, count(*) AS n_rows FROM z GROUP BY location)
, g AS (SELECT t.location, t.n_rows, sz.list_size FROM t, (SELECT unnest([0, 1, 2, 3]) AS list_size) sz)
SELECT g.location, g.list_size::INTEGER AS list_size,
       (SELECT count(*) FROM z WHERE z.location = g.location AND z.list_size = g.list_size) AS n,
       (SELECT count(*) FROM z WHERE z.location = g.location AND z.list_size = g.list_size)::DOUBLE / g.n_rows AS share
FROM g
