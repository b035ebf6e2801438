SELECT region_id, region_name, year, sum(value) AS value FROM split GROUP BY 1, 2, 3
