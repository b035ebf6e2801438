SELECT geoid AS region_id, any_value(name) AS region_name, any_value(geometry) AS geometry
FROM region_boundaries WHERE geoid IN (SELECT region_id FROM core) GROUP BY geoid
