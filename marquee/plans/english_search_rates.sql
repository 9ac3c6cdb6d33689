, f AS (
  SELECT location,
         coalesce(lang = ['English'], false) AS only_en,
         coalesce(list_contains(lang, 'English'), false) AS has_en
  FROM s
), g AS (
  SELECT location, count(*) AS n, count(*) FILTER (WHERE only_en) AS n_only, count(*) FILTER (WHERE has_en) AS n_contains FROM f GROUP BY location
  UNION ALL
  SELECT NULL, count(*), count(*) FILTER (WHERE only_en), count(*) FILTER (WHERE has_en) FROM f
)
SELECT location, n, n_only, n_contains, n_only::DOUBLE / n AS share_only, n_contains::DOUBLE / n AS share_contains FROM g
