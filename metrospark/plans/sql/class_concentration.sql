SELECT class_code, year, sum(value * value) / (sum(value) * sum(value)) AS hhi,
       (SELECT sum(v) FROM (SELECT value AS v FROM panel p2
                            WHERE p2.year = p.year AND p2.class_code = p.class_code
                            ORDER BY value DESC LIMIT 5)) / sum(value) * 100 AS top5_share
FROM panel p GROUP BY class_code, year HAVING sum(value) > 0
