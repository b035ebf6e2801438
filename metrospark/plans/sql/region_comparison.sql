SELECT region_id, region_name, year, value AS metric_value FROM enriched
WHERE region_id IN (SELECT region_id FROM core_leaders)
