, m AS (SELECT location, unnest(CASE WHEN len(genres) > 0 THEN genres ELSE [NULL] END) AS term FROM s)
, c AS (SELECT location, term, count(*) AS n FROM m GROUP BY location, term)
, dem AS (SELECT location AS city, term AS genre, n::DOUBLE / sum(n) OVER (PARTITION BY location) AS demand_share FROM c)
, d AS (SELECT unnest(['Bay Hollow', 'Lakemoor', 'Stone Hill', 'Coral Point', 'Sea Gate']) AS city)
, rows_ AS (SELECT d.city, mv.genres FROM d JOIN c_movies mv ON coalesce(list_contains(mv.cities, d.city), false))
, held AS (SELECT city, genre, count(*) AS n_rows FROM (SELECT city, unnest(list_distinct(genres)) AS genre FROM rows_) WHERE genre IS NOT NULL GROUP BY 1, 2)
, tot AS (SELECT city, sum(coalesce(len(list_filter(genres, lambda g: g IS NOT NULL)), 0)) AS n_mentions FROM rows_ GROUP BY city)
, sup AS (SELECT held.city, held.genre, held.n_rows::DOUBLE / nullif(tot.n_mentions, 0) AS supply_share FROM held JOIN tot USING (city))
, dd AS (SELECT * FROM dem WHERE city IN (SELECT city FROM d) AND genre IS NOT NULL)
, j AS (SELECT coalesce(dd.city, sup.city) AS city, coalesce(dd.genre, sup.genre) AS genre,
               coalesce(dd.demand_share, 0) AS demand_share, coalesce(sup.supply_share, 0) AS supply_share
        FROM dd FULL JOIN sup ON dd.city = sup.city AND dd.genre = sup.genre)
SELECT city, genre, demand_share, supply_share, demand_share - supply_share AS gap FROM j WHERE demand_share > 0 OR supply_share > 0
