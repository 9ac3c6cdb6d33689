, c AS (SELECT genres[1] AS genre, count(*) AS n FROM c_movies WHERE len(genres) = 1 GROUP BY genres[1])
, r AS (SELECT row_number() OVER (ORDER BY n DESC, genre ASC NULLS LAST) AS rank, genre, n FROM c)
SELECT rank::INTEGER AS rank, genre, n FROM r WHERE rank <= 3
