-- Core rows with national share and rate per 100,000 (scale, round half to even, unscale).
enriched AS (
    SELECT c.*,
           CASE WHEN t.total = 0 THEN NULL
                ELSE round_even(c.value / t.total * 100 * 1000, 0) / 1000 END AS national_share,
           p.population,
           CASE WHEN p.population IS NULL OR p.population = 0 THEN NULL
                ELSE round_even(c.value / p.population * 100000 * 1000, 0) / 1000 END AS per_100k
    FROM core c
    JOIN (SELECT year, sum(value) AS total FROM core GROUP BY year) t USING (year)
    LEFT JOIN population p ON p.region_id = c.region_id AND p.year = c.year
),
core_leaders AS (
    SELECT region_id, region_name, sum(value) AS value FROM core GROUP BY 1, 2
    ORDER BY value DESC, region_id, region_name LIMIT 5
)
