WITH every_patent AS (
    SELECT i.inventor_id, i.patent_id, p.year, k.geoid AS region_id
    FROM patent_inventors i JOIN ent e USING (patent_id) JOIN pat p USING (patent_id)
    JOIN locations l ON l.id = i.location_id AND l.country = 'US'
    JOIN (SELECT DISTINCT location_id, geoid FROM pip) k ON k.location_id = l.id
    WHERE p.year BETWEEN 1976 AND 2024
),
counted AS (SELECT inventor_id, year, region_id, count(DISTINCT patent_id) AS n FROM every_patent GROUP BY 1, 2, 3),
homes AS (SELECT inventor_id, year, first(region_id ORDER BY n DESC, region_id) AS home FROM counted GROUP BY 1, 2),
steps AS (SELECT *, lag(home) OVER (PARTITION BY inventor_id ORDER BY year) AS before FROM homes)
SELECT s.before AS from_id, s.home AS to_id, s.year, a.region_name AS from_name, b.region_name AS to_name, count(*) AS inventors
FROM steps s LEFT JOIN region_names a ON a.geoid = s.before LEFT JOIN region_names b ON b.geoid = s.home
WHERE s.before <> s.home GROUP BY 1, 2, 3, 4, 5
