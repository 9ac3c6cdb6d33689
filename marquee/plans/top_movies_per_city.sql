, c AS (SELECT city, movie_id, sum(number_of_tickets) AS tickets FROM c_tickets WHERE city IS NOT NULL GROUP BY city, movie_id)
, r AS (SELECT city, row_number() OVER (PARTITION BY city ORDER BY tickets DESC NULLS LAST, movie_id ASC) AS rank, movie_id, tickets FROM c)
SELECT city, rank::INTEGER AS rank, movie_id, tickets::BIGINT AS tickets FROM r WHERE rank <= 10
