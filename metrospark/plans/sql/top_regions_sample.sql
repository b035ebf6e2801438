SELECT region_id, region_name, year, value, class_code, class_label, category, level FROM core
WHERE region_id IN (SELECT region_id FROM core GROUP BY region_id ORDER BY sum(value) DESC, region_id LIMIT 40)
