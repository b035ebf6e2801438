WITH rebuilt AS (
    SELECT (row_number() OVER (ORDER BY value DESC, region_id, region_name))::INTEGER AS rank,
           region_id, region_name, value
    FROM (SELECT region_id, region_name, value FROM core WHERE year = 2012
          ORDER BY value DESC, region_id, region_name LIMIT 8)
),
ctrl AS (
    SELECT (row_number() OVER (ORDER BY count_2012 DESC, regional_title))::INTEGER AS rank,
           regional_title AS control_title, count_2012 AS control_value
    FROM (SELECT * FROM control_ranking WHERE regional_title IS NOT NULL AND count_2012 IS NOT NULL
          ORDER BY count_2012 DESC, regional_title LIMIT 5)
)
SELECT r.rank, r.region_id, r.region_name, r.value, c.control_title, c.control_value,
       CASE WHEN r.region_name IS NOT NULL AND c.control_title IS NOT NULL
            THEN trim(regexp_replace(upper(r.region_name), '[^A-Z0-9]+', ' ', 'g'))
               = trim(regexp_replace(upper(c.control_title), '[^A-Z0-9]+', ' ', 'g')) END AS same_name
FROM rebuilt r LEFT JOIN ctrl c USING (rank)
