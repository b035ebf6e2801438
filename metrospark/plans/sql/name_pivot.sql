WITH hits AS (
    SELECT * FROM core
    WHERE EXISTS (SELECT 1 FROM top_two t WHERE contains(core.region_name, t.region_name))
),
means AS (SELECT year, region_name, avg(value) AS value FROM hits GROUP BY 1, 2)
SELECT y.year, n.region_name, m.value
FROM (SELECT DISTINCT year FROM hits) y
CROSS JOIN (SELECT DISTINCT region_name FROM hits) n
LEFT JOIN means m ON m.year = y.year AND m.region_name = n.region_name
