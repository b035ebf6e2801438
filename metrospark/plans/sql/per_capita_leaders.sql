SELECT (row_number() OVER (ORDER BY per_100k DESC NULLS LAST, region_id, region_name))::INTEGER AS rank,
       region_id, region_name, value, population, per_100k
FROM enriched WHERE year = 2015 AND population > 250000
ORDER BY per_100k DESC NULLS LAST, region_id, region_name LIMIT 8
