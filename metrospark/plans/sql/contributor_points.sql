WITH ent AS (
    SELECT patent_id, CASE WHEN bool_or(coalesce(starts_with(group_id, 'B64G'), false)) THEN 'Space' ELSE 'Aviation' END AS category
    FROM patent_cpc GROUP BY patent_id HAVING bool_or(coalesce(subsection_id = 'B64', false))
),
pat AS (
    SELECT id AS patent_id, TRY_CAST(substr(date, 1, 4) AS INTEGER) AS year FROM patents
    WHERE country = 'US' AND type = 'utility'
)
SELECT l.latitude AS lat, l.longitude AS lon, p.year, e.category, i.patent_id
FROM patent_inventors i
JOIN ent e ON e.patent_id = i.patent_id
JOIN pat p ON p.patent_id = i.patent_id AND p.year BETWEEN 2016 AND 2024
JOIN locations l ON l.id = i.location_id AND l.country = 'US'
     AND l.latitude IS NOT NULL AND l.longitude IS NOT NULL
