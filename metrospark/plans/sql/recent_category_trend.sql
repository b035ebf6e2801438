SELECT year, category, sum(value) AS value FROM split GROUP BY 1, 2
