SELECT year, value, region_name AS label FROM core WHERE region_id = (SELECT region_id FROM leader)
