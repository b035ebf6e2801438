SELECT region_id, regional_title FROM (
    SELECT region_id, regional_title, bool_or(has_boundary) AS has_boundary FROM named GROUP BY 1, 2
) WHERE NOT has_boundary
ORDER BY regional_title, region_id LIMIT 15
