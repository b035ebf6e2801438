SELECT (row_number() OVER (ORDER BY value DESC NULLS LAST, region_id, region_name))::INTEGER AS rank,
       region_id, region_name, value, national_share, population, per_100k
FROM enriched WHERE year = 2015
ORDER BY value DESC NULLS LAST, region_id, region_name LIMIT 15
