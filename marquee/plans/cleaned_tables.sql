-- Cleaned cinema tables in DuckDB, used as the common prefix of the reference
-- SQL of each job.  The raw tables users, tickets, movies, credits_1,
-- credits_2 and searches are views of the raw exports.  List literals are
-- read with regular expressions here, independently of the Spark decoder:
-- quoted strings are extracted one by one and their escapes undone.
WITH c_users AS (
  SELECT CAST(user_id AS BIGINT) AS user_id, user_location FROM users
), c_tickets AS (
  SELECT CAST(user_id AS BIGINT) AS user_id, CAST(movie_id AS BIGINT) AS movie_id,
         CAST(number_of_tickets AS INTEGER) AS number_of_tickets, city,
         CAST(cinema_id AS BIGINT) AS cinema_id
  FROM tickets
), c_searches AS (
  SELECT
    CASE WHEN regexp_full_match(trim(user_id), '[+-]?[0-9]+') THEN TRY_CAST(trim(user_id) AS BIGINT) END AS user_id,
    CASE WHEN trim(genres) LIKE '[%]' THEN list_transform(regexp_extract_all(genres, '''(?:[^''\\]|\\.)*''|"(?:[^"\\]|\\.)*"'), lambda x: replace(replace(replace(x[2:-2], '\xa0', chr(160)), '\''', ''''), '\\', '\')) END AS genres,
    CASE WHEN trim(lang) LIKE '[%]' THEN list_transform(regexp_extract_all(lang, '''(?:[^''\\]|\\.)*''|"(?:[^"\\]|\\.)*"'), lambda x: replace(replace(replace(x[2:-2], '\xa0', chr(160)), '\''', ''''), '\\', '\')) END AS lang,
    CASE WHEN trim(actors) LIKE '[%]' THEN list_transform(regexp_extract_all(actors, '''(?:[^''\\]|\\.)*''|"(?:[^"\\]|\\.)*"'), lambda x: replace(replace(replace(x[2:-2], '\xa0', chr(160)), '\''', ''''), '\\', '\')) END AS actors,
    CASE WHEN trim(director) LIKE '[%]' THEN list_transform(regexp_extract_all(director, '''(?:[^''\\]|\\.)*''|"(?:[^"\\]|\\.)*"'), lambda x: replace(replace(replace(x[2:-2], '\xa0', chr(160)), '\''', ''''), '\\', '\')) END AS director,
    CASE WHEN trim(cities) LIKE '[%]' THEN list_transform(regexp_extract_all(cities, '''(?:[^''\\]|\\.)*''|"(?:[^"\\]|\\.)*"'), lambda x: replace(replace(replace(x[2:-2], '\xa0', chr(160)), '\''', ''''), '\\', '\')) END AS cities,
    CASE WHEN trim(country) LIKE '[%]' THEN list_transform(regexp_extract_all(country, '''(?:[^''\\]|\\.)*''|"(?:[^"\\]|\\.)*"'), lambda x: replace(replace(replace(x[2:-2], '\xa0', chr(160)), '\''', ''''), '\\', '\')) END AS country,
    CASE WHEN trim(from_realese_date) LIKE '[%]' THEN TRY_CAST(regexp_extract(from_realese_date, '^\s*\[\s*([+-]?[0-9]+)\s*[,\]]', 1) AS INTEGER) END AS from_year,
    CASE WHEN trim(production_company) LIKE '[%]' THEN list_transform(regexp_extract_all(production_company, '''(?:[^''\\]|\\.)*''|"(?:[^"\\]|\\.)*"'), lambda x: replace(replace(replace(x[2:-2], '\xa0', chr(160)), '\''', ''''), '\\', '\')) END AS production_company
  FROM searches
), c_movies AS (
  SELECT
    CASE WHEN regexp_full_match(trim(movie_id), '[+-]?[0-9]+') THEN TRY_CAST(trim(movie_id) AS BIGINT) END AS movie_id,
    CASE WHEN trim(genres) LIKE '[%]' THEN list_transform(regexp_extract_all(genres, '''name'': (''(?:[^''\\]|\\.)*''|"(?:[^"\\]|\\.)*")', 1), lambda x: replace(replace(replace(x[2:-2], '\xa0', chr(160)), '\''', ''''), '\\', '\')) END AS genres,
    overview,
    CASE WHEN trim(production_companies) LIKE '[%]' THEN list_transform(regexp_extract_all(production_companies, '''name'': (''(?:[^''\\]|\\.)*''|"(?:[^"\\]|\\.)*")', 1), lambda x: replace(replace(replace(x[2:-2], '\xa0', chr(160)), '\''', ''''), '\\', '\')) END AS production_companies,
    CASE WHEN trim(production_countries) LIKE '[%]' THEN list_transform(regexp_extract_all(production_countries, '''name'': (''(?:[^''\\]|\\.)*''|"(?:[^"\\]|\\.)*")', 1), lambda x: replace(replace(replace(x[2:-2], '\xa0', chr(160)), '\''', ''''), '\\', '\')) END AS production_countries,
    CASE WHEN regexp_full_match(CASE WHEN contains(release_date, '-') THEN left(release_date, 4) ELSE right(release_date, 4) END, '[0-9]{4}')
         THEN CAST(CASE WHEN contains(release_date, '-') THEN left(release_date, 4) ELSE right(release_date, 4) END AS INTEGER) END AS release_year,
    CASE WHEN regexp_full_match(trim(revenue), '[+-]?[0-9]+') THEN TRY_CAST(trim(revenue) AS BIGINT) END AS revenue,
    CASE WHEN trim(spoken_languages) LIKE '[%]' THEN list_transform(regexp_extract_all(spoken_languages, '''name'': (''(?:[^''\\]|\\.)*''|"(?:[^"\\]|\\.)*")', 1), lambda x: replace(replace(replace(x[2:-2], '\xa0', chr(160)), '\''', ''''), '\\', '\')) END AS spoken_languages,
    tagline,
    title,
    CASE WHEN trim(cities) LIKE '[%]' THEN list_transform(regexp_extract_all(cities, '''(?:[^''\\]|\\.)*''|"(?:[^"\\]|\\.)*"'), lambda x: replace(replace(replace(x[2:-2], '\xa0', chr(160)), '\''', ''''), '\\', '\')) END AS cities
  FROM movies
), raw_credits AS (
  SELECT "cast", crew, id FROM credits_1
  UNION ALL
  SELECT "cast", crew, id FROM credits_2
), c_credits AS (
  SELECT
    CASE WHEN regexp_full_match(trim(id), '[+-]?[0-9]+') THEN TRY_CAST(trim(id) AS BIGINT) END AS movie_id,
    CASE WHEN trim("cast") LIKE '[%]' THEN list_transform(regexp_extract_all("cast", '''name'': (''(?:[^''\\]|\\.)*''|"(?:[^"\\]|\\.)*")', 1), lambda x: replace(replace(replace(x[2:-2], '\xa0', chr(160)), '\''', ''''), '\\', '\')) END AS actors,
    CASE WHEN trim(crew) LIKE '[%]' THEN list_transform(
      list_filter(regexp_extract_all(crew, '\{[^{}]*\}'), lambda r: contains(r, '''job'': ''Director''')),
      lambda r: replace(replace(replace(regexp_extract(r, '''name'': (''(?:[^''\\]|\\.)*''|"(?:[^"\\]|\\.)*")', 1)[2:-2], '\xa0', chr(160)), '\''', ''''), '\\', '\')) END AS director
  FROM raw_credits
), s AS (
  SELECT c_searches.*, c_users.user_location AS location
  FROM c_searches JOIN c_users USING (user_id)
  WHERE c_users.user_location IS NOT NULL
)
