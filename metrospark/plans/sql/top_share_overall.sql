WITH names AS (
    SELECT region_name, sum(value) AS value FROM core GROUP BY region_name
    ORDER BY value DESC, region_name LIMIT 10
)
SELECT (row_number() OVER (ORDER BY value DESC, region_name))::INTEGER AS rank, region_name, value,
       round_even((SELECT sum(value) FROM names) / nullif((SELECT sum(value) FROM core), 0) * 100 * 10, 0) / 10
           AS top10_share
FROM names
