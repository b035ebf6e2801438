SELECT count(*)::BIGINT AS rows, count(DISTINCT region_id)::BIGINT AS regions,
       count(DISTINCT year)::BIGINT AS years, min(year)::INTEGER AS first_year, max(year)::INTEGER AS last_year
FROM core
