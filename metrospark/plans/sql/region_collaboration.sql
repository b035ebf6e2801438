WITH pairs AS (
    SELECT DISTINCT w.patent_id, w.year, w.category, p.geoid AS region_id
    FROM weighted w JOIN (SELECT DISTINCT location_id, geoid FROM pip) p USING (location_id)
)
SELECT a.region_id AS region_a, b.region_id AS region_b, a.year, na.region_name AS name_a, nb.region_name AS name_b,
       count(*) AS patents, count(*) FILTER (a.category = 'Space') AS space
FROM pairs a JOIN pairs b ON a.patent_id = b.patent_id AND a.region_id < b.region_id
LEFT JOIN region_names na ON na.geoid = a.region_id
LEFT JOIN region_names nb ON nb.geoid = b.region_id
GROUP BY 1, 2, 3, 4, 5
