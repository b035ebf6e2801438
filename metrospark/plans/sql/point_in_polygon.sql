SELECT DISTINCT location_id, region_id FROM pip
