, own AS (SELECT CASE location WHEN 'Bridge Farm' THEN 'Lakemoor' ELSE location END AS site, * FROM s)
, found AS (
  SELECT site, min(from_year) AS min_year,
         list_sort(list_filter(['Bay Hollow', 'Lakemoor', 'Stone Hill', 'Coral Point', 'Sea Gate'], lambda c: list_contains(flatten(list(cities) FILTER (WHERE cities IS NOT NULL)), c))) AS cities,
         count(*) FILTER (WHERE len(actors) > 0) * 10 >= count(*) AS actors, count(*) FILTER (WHERE len(director) > 0) * 10 >= count(*) AS director
  FROM own GROUP BY site
)
, deployed AS (
  SELECT * FROM (VALUES ('Bay Hollow', '2010', 'Bay Hollow, Lakemoor, Sea Gate', 'true', 'true'), ('Lakemoor', '1990', 'Bay Hollow, Lakemoor', 'true', 'false'),
                        ('Stone Hill', '1990', 'Sea Gate, Stone Hill', 'true', 'false'), ('Coral Point', '1990', 'Coral Point', 'false', 'false'),
                        ('Sea Gate', '2010', 'Sea Gate, Stone Hill', 'true', 'false')) v(site, y, c, a, d)
)
, texts AS (
  SELECT site, 'min_year' AS rule, y AS deployed, min_year::VARCHAR AS derived FROM deployed LEFT JOIN found USING (site)
  UNION ALL SELECT site, 'cities', c, array_to_string(cities, ', ') FROM deployed LEFT JOIN found USING (site)
  UNION ALL SELECT site, 'actors', a, actors::VARCHAR FROM deployed LEFT JOIN found USING (site)
  UNION ALL SELECT site, 'director', d, director::VARCHAR FROM deployed LEFT JOIN found USING (site)
)
SELECT site, rule, deployed, derived, coalesce(deployed = derived, false) AS same FROM texts
