SELECT region_id, region_name, start_value, end_value,
       round_even((pow((end_value + 1) / (start_value + 1), 1.0 / 15) * 100 - 100) * 10, 0) / 10 AS cagr
FROM (
    SELECT region_id, region_name,
           coalesce(sum(CASE WHEN year = 2000 THEN value END), 0) AS start_value,
           coalesce(sum(CASE WHEN year = 2015 THEN value END), 0) AS end_value,
           sum(value) AS total, bool_or(year IN (2000, 2015)) AS has_end
    FROM core GROUP BY region_id, region_name
) g WHERE has_end AND total >= 30
