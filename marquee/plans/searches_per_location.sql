SELECT location, count(*) AS n_searches FROM s GROUP BY location
