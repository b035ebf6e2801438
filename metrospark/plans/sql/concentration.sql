SELECT year, sum(value * value) / (sum(value) * sum(value)) AS hhi,
       (SELECT sum(v) FROM (SELECT value AS v FROM core c2 WHERE c2.year = c.year
                            ORDER BY value DESC LIMIT 5)) / sum(value) * 100 AS top5_share
FROM core c GROUP BY year HAVING sum(value) > 0
