-- The two leading (region, name) groups of the core panel by all-years total.
top_two AS (
    SELECT region_id, region_name, sum(value) AS total FROM core GROUP BY 1, 2
    ORDER BY total DESC, region_id, region_name LIMIT 2
),
leader AS (SELECT region_id FROM top_two ORDER BY total DESC, region_id, region_name LIMIT 1)
