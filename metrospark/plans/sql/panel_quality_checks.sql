WITH b AS (
    SELECT count(*) AS rows, count_if(region_id IS NULL) AS null_region_id, count_if(value IS NULL) AS null_value,
           min(year) AS min_year, max(year) AS max_year, count(DISTINCT region_id) AS regions
    FROM panel
),
rep AS (SELECT count(*) AS n FROM (SELECT 1 FROM panel GROUP BY region_id, year, class_code HAVING count(*) > 1)),
unm AS (SELECT count(*) AS n FROM (SELECT DISTINCT region_id FROM panel) p
        WHERE region_id NOT IN (SELECT geoid FROM region_boundaries WHERE geoid IS NOT NULL))
SELECT 'rows' AS "check", rows::BIGINT AS value, rows > 0 AS passed FROM b UNION ALL
SELECT 'null_region_id', null_region_id::BIGINT, null_region_id = 0 FROM b UNION ALL
SELECT 'null_value', null_value::BIGINT, null_value = 0 FROM b UNION ALL
SELECT 'min_year', min_year::BIGINT, min_year >= 2000 FROM b UNION ALL
SELECT 'max_year', max_year::BIGINT, max_year <= 2015 FROM b UNION ALL
SELECT 'regions', regions::BIGINT, NULL::BOOLEAN FROM b UNION ALL
SELECT 'repeated_cells', (SELECT n FROM rep)::BIGINT, NULL::BOOLEAN UNION ALL
SELECT 'unmatched_regions', (SELECT n FROM unm)::BIGINT, NULL::BOOLEAN
