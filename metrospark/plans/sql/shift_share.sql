WITH cells AS (
    SELECT region_id, region_name, class_label,
           coalesce(sum(CASE WHEN year = 2000 THEN value END), 0) AS s,
           coalesce(sum(CASE WHEN year = 2015 THEN value END), 0) AS e
    FROM panel WHERE year IN (2000, 2015) GROUP BY 1, 2, 3
),
nat AS (SELECT sum(e) / nullif(sum(s), 0) - 1 AS g FROM cells),
cls AS (SELECT class_label, sum(e) / nullif(sum(s), 0) - 1 AS gi FROM cells GROUP BY 1),
parts AS (
    SELECT c.region_id, c.region_name, c.s, c.e,
           c.s * n.g AS ns, c.s * (k.gi - n.g) AS im,
           c.s * ((CASE WHEN c.s = 0 THEN 0 ELSE c.e / c.s - 1 END) - k.gi) AS cs
    FROM cells c CROSS JOIN nat n JOIN cls k USING (class_label)
),
regions AS (
    SELECT region_id, region_name, sum(s) AS start_value, sum(e) AS end_value,
           coalesce(sum(ns), 0) AS ns, coalesce(sum(im), 0) AS im, coalesce(sum(cs), 0) AS cs
    FROM parts GROUP BY 1, 2
)
SELECT region_id, region_name, start_value, end_value,
       round_even(ns * 10, 0) / 10 AS ns, round_even(im * 10, 0) / 10 AS im,
       round_even(cs * 10, 0) / 10 AS cs, round_even((end_value - start_value) * 10, 0) / 10 AS actual_change
FROM regions ORDER BY end_value DESC, region_id LIMIT 12
