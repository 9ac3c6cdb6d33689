SELECT location, genres AS combination, count(*) AS n
FROM s WHERE coalesce(len(genres), 0) = 2
GROUP BY location, genres HAVING count(*) > 800
