SELECT year, (row_number() OVER (PARTITION BY year ORDER BY value DESC, region_id, region_name))::INTEGER AS rank,
       region_id, region_name, value
FROM core
WHERE region_id IN (SELECT region_id FROM core GROUP BY region_id ORDER BY sum(value) DESC, region_id LIMIT 10)
