, t AS (
  SELECT 'searches' AS source, 'genres' AS facet, unnest(genres) AS term FROM c_searches
  UNION ALL SELECT 'searches', 'lang', unnest(lang) FROM c_searches
  UNION ALL SELECT 'searches', 'actors', unnest(actors) FROM c_searches
  UNION ALL SELECT 'searches', 'director', unnest(director) FROM c_searches
  UNION ALL SELECT 'searches', 'cities', unnest(cities) FROM c_searches
  UNION ALL SELECT 'searches', 'country', unnest(country) FROM c_searches
  UNION ALL SELECT 'searches', 'production_company', unnest(production_company) FROM c_searches
  UNION ALL SELECT 'movies', 'genres', unnest(genres) FROM c_movies
  UNION ALL SELECT 'movies', 'production_companies', unnest(production_companies) FROM c_movies
  UNION ALL SELECT 'movies', 'production_countries', unnest(production_countries) FROM c_movies
  UNION ALL SELECT 'movies', 'spoken_languages', unnest(spoken_languages) FROM c_movies
  UNION ALL SELECT 'movies', 'cities', unnest(cities) FROM c_movies
  UNION ALL SELECT 'credits', 'actors', unnest(actors) FROM c_credits
  UNION ALL SELECT 'credits', 'director', unnest(director) FROM c_credits
)
SELECT source, facet, count(DISTINCT term) FILTER (WHERE term IS NOT NULL AND term <> '') AS n_terms
FROM t GROUP BY source, facet
