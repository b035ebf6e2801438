SELECT year, sum(value) AS value FROM core GROUP BY year
