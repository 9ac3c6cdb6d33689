SELECT location, min(from_year) AS min_year FROM s GROUP BY location
