SELECT year, sum(value * value) / (sum(value) * sum(value)) AS hhi,
       (SELECT sum(v) FROM (SELECT value AS v FROM rollup_rows r2 WHERE r2.year = r.year
                            ORDER BY value DESC LIMIT 5)) / sum(value) * 100 AS top5_share
FROM rollup_rows r GROUP BY year HAVING sum(value) > 0
