WITH yearly AS (SELECT year, sum(value) AS value FROM core GROUP BY year)
SELECT (SELECT year FROM yearly ORDER BY value DESC, year LIMIT 1)::INTEGER AS peak_year,
       max(value) AS peak_value, sum(value) AS total
FROM yearly HAVING count(*) > 0
