SELECT region_id, region_name, year, category, value FROM split
