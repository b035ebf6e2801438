-- Classified recent US utility patents, their located US inventor rows with
-- weight 1 / n, and the rounded region-year-category split.
ent AS (
    SELECT patent_id, CASE WHEN bool_or(coalesce(starts_with(group_id, 'B64G'), false)) THEN 'Space' ELSE 'Aviation' END AS category
    FROM patent_cpc GROUP BY patent_id HAVING bool_or(coalesce(subsection_id = 'B64', false))
),
pat AS (
    SELECT id AS patent_id, TRY_CAST(substr(date, 1, 4) AS INTEGER) AS year FROM patents
    WHERE country = 'US' AND type = 'utility'
),
scoped AS (
    SELECT i.patent_id, i.location_id, p.year, e.category
    FROM patent_inventors i JOIN ent e USING (patent_id) JOIN pat p USING (patent_id)
    WHERE p.year BETWEEN 2016 AND 2024
),
weighted AS (
    SELECT s.*, count(*) OVER (PARTITION BY s.patent_id) AS n
    FROM scoped s JOIN locations l ON l.id = s.location_id AND l.country = 'US'
         AND l.latitude IS NOT NULL AND l.longitude IS NOT NULL
),
region_names AS (SELECT geoid, min(name) AS region_name FROM region_boundaries GROUP BY geoid),
split AS (
    SELECT k.geoid AS region_id, nm.region_name, w.year, w.category,
           round_even(sum(1.0 / w.n) * 1000, 0) / 1000 AS value
    FROM weighted w JOIN (SELECT DISTINCT location_id, geoid FROM pip) k USING (location_id)
    LEFT JOIN region_names nm ON nm.geoid = k.geoid
    GROUP BY 1, 2, 3, 4
),
rollup_rows AS (
    SELECT region_id, region_name, year, round_even(sum(value) * 1000, 0) / 1000 AS value,
           'B64' AS class_code, 'Aerospace (CPC B64)' AS class_label,
           'Aeronautics & Astronautics' AS category, 'Metropolitan Statistical Area' AS level
    FROM split GROUP BY 1, 2, 3
)
