-- Yearly population per region: area total lines melted for 2010-2015 and
-- backfilled from the 2010 estimate to 1976.
pop_lines AS (
    SELECT CASE WHEN length(cbsa) >= 5 THEN cbsa ELSE lpad(cbsa, 5, '0') END AS region_id, *
    FROM population_estimates
    WHERE stcou IS NULL AND coalesce(contains(lsad, 'Statistical Area'), false)
),
population AS (
    SELECT region_id, y::INTEGER AS year, population::BIGINT AS population FROM (
        SELECT region_id, 2010 AS y, popestimate2010 AS population FROM pop_lines UNION ALL
        SELECT region_id, 2011, popestimate2011 FROM pop_lines UNION ALL
        SELECT region_id, 2012, popestimate2012 FROM pop_lines UNION ALL
        SELECT region_id, 2013, popestimate2013 FROM pop_lines UNION ALL
        SELECT region_id, 2014, popestimate2014 FROM pop_lines UNION ALL
        SELECT region_id, 2015, popestimate2015 FROM pop_lines
    ) WHERE population IS NOT NULL
    UNION ALL
    SELECT region_id, y::INTEGER, popestimate2010::BIGINT FROM pop_lines, range(1976, 2010) r(y)
    WHERE popestimate2010 IS NOT NULL
)
