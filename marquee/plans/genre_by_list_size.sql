, z AS (SELECT location, coalesce(len(genres), 0) AS list_size, genres FROM s)
, grp AS (SELECT location, list_size, count(*) AS n_rows FROM z GROUP BY location, list_size)
, terms AS (SELECT unnest(['Drama', 'Action', 'Comedy', 'Family', 'Documentary']) AS term)
SELECT grp.location, grp.list_size::INTEGER AS list_size, terms.term,
       (SELECT count(*) FROM z WHERE z.location = grp.location AND z.list_size = grp.list_size AND coalesce(list_contains(z.genres, terms.term), false)) AS n,
       (SELECT count(*) FROM z WHERE z.location = grp.location AND z.list_size = grp.list_size AND coalesce(list_contains(z.genres, terms.term), false))::DOUBLE / grp.n_rows AS share
FROM grp, terms
