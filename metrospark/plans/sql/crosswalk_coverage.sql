SELECT count_if(has_boundary)::BIGINT AS matched, count(*)::BIGINT AS total,
       count_if(has_boundary)::DOUBLE / nullif(count(*), 0) AS rate
FROM (SELECT region_id, regional_title, bool_or(has_boundary) AS has_boundary
      FROM named GROUP BY region_id, regional_title)
