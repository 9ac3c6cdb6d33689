, mentions AS (
  SELECT 'genres' AS choice, location, unnest(CASE WHEN len(genres) > 0 THEN genres ELSE [NULL] END) AS value, 1 AS n FROM s
  UNION ALL SELECT 'lang', location, unnest(CASE WHEN len(lang) > 0 THEN lang ELSE [NULL] END), 1 FROM s
  UNION ALL SELECT 'actors', location, unnest(CASE WHEN len(actors) > 0 THEN actors ELSE [NULL] END), 1 FROM s
  UNION ALL SELECT 'director', location, unnest(CASE WHEN len(director) > 0 THEN director ELSE [NULL] END), 1 FROM s
  UNION ALL SELECT 'cities', location, unnest(CASE WHEN len(cities) > 0 THEN cities ELSE [NULL] END), 1 FROM s
  UNION ALL SELECT 'country', location, unnest(CASE WHEN len(country) > 0 THEN country ELSE [NULL] END), 1 FROM s
  UNION ALL SELECT 'production_company', location, unnest(CASE WHEN len(production_company) > 0 THEN production_company ELSE [NULL] END), 1 FROM s
  UNION ALL SELECT 'from_year', location, from_year::VARCHAR, 1 FROM s
  UNION ALL SELECT 'ticket_city', u.user_location, t.city, t.number_of_tickets FROM c_tickets t JOIN c_users u USING (user_id)
            WHERE u.user_location IS NOT NULL AND t.city IS NOT NULL AND t.number_of_tickets > 0
)
, cells AS (SELECT choice, location, value, sum(n)::DOUBLE AS o FROM mentions GROUP BY ALL)
, fit AS (SELECT choice, o * o / sum(o) OVER (PARTITION BY choice, location) / sum(o) OVER (PARTITION BY choice, value) AS part, o, location, value FROM cells)
, t AS (SELECT choice, sum(o) AS n, count(DISTINCT location)::DOUBLE AS r, count(DISTINCT coalesce('=' || value, ''))::DOUBLE AS c, sum(part) AS total FROM fit GROUP BY choice)
SELECT choice, n::BIGINT AS n, r::BIGINT AS n_locations, c::BIGINT AS n_values,
       CASE WHEN n >= 2 AND least(r - (r - 1) ** 2 / (n - 1), c - (c - 1) ** 2 / (n - 1)) > 1
            THEN sqrt(greatest(0, total - 1 - (r - 1) * (c - 1) / (n - 1)) / (least(r - (r - 1) ** 2 / (n - 1), c - (c - 1) ** 2 / (n - 1)) - 1)) END AS strength
FROM t
