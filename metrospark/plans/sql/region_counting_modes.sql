WITH pairs AS (
    SELECT DISTINCT w.patent_id, w.year, w.category, k.geoid AS region_id
    FROM weighted w JOIN (SELECT DISTINCT location_id, geoid FROM pip) k USING (location_id)
),
k AS (SELECT patent_id, count(*) AS n FROM pairs GROUP BY patent_id)
SELECT region_id, year, category, 'fractional' AS mode, round_even(sum(1.0 / n) * 1000, 0) / 1000 AS value
FROM pairs JOIN k USING (patent_id) GROUP BY 1, 2, 3
UNION ALL
SELECT region_id, year, category, 'whole', count(*)::DOUBLE FROM pairs GROUP BY 1, 2, 3
