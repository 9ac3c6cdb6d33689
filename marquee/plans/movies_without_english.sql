SELECT count(*) FILTER (WHERE NOT coalesce(list_contains(spoken_languages, 'English'), false)) AS n_missing,
       count(*) AS n,
       (count(*) FILTER (WHERE NOT coalesce(list_contains(spoken_languages, 'English'), false)))::DOUBLE / nullif(count(*), 0) AS share
FROM c_movies
