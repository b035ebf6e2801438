SELECT (row_number() OVER (ORDER BY value DESC, region_id, region_name))::INTEGER AS rank,
       region_id, region_name, value
FROM (SELECT region_id, region_name, sum(value) AS value FROM core GROUP BY 1, 2)
ORDER BY value DESC, region_id, region_name LIMIT 5
