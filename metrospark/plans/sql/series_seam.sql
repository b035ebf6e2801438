WITH rows_then AS (
    SELECT i.patent_id, i.location_id, p.year, e.category, count(*) OVER (PARTITION BY i.patent_id) AS n
    FROM patent_inventors i JOIN ent e USING (patent_id) JOIN pat p USING (patent_id)
    JOIN locations l ON l.id = i.location_id AND l.country = 'US' AND l.latitude IS NOT NULL AND l.longitude IS NOT NULL
    WHERE p.year BETWEEN 2000 AND 2015
),
split_then AS (
    SELECT k.geoid AS region_id, w.year, w.category, round_even(sum(1.0 / w.n) * 1000, 0) / 1000 AS value
    FROM rows_then w JOIN (SELECT DISTINCT location_id, geoid FROM pip) k USING (location_id) GROUP BY 1, 2, 3
),
located AS (SELECT region_id, year, round_even(sum(value) * 1000, 0) / 1000 AS b FROM split_then GROUP BY 1, 2),
report AS (
    SELECT region_id, year, sum(value) AS a FROM core WHERE region_id IN (SELECT geoid FROM region_boundaries) GROUP BY 1, 2
),
pairs AS (
    SELECT region_id, year, coalesce(a, 0) AS a, coalesce(b, 0) AS b FROM report FULL JOIN located USING (region_id, year)
)
SELECT year, count(*) AS regions, sum(a) AS report_total, sum(b) AS located_total,
       CASE WHEN sum(a) <> 0 THEN sum(b) / sum(a) END AS ratio,
       CASE WHEN min(a) < max(a) AND min(b) < max(b) THEN corr(a, b) END AS correlation
FROM pairs GROUP BY year
