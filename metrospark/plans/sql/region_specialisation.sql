WITH classes AS (SELECT DISTINCT patent_id, group_id AS class_code FROM patent_cpc),
k AS (SELECT patent_id, count(*) AS n_classes FROM classes GROUP BY patent_id),
weighted AS (
    SELECT i.patent_id, i.location_id, count(*) OVER (PARTITION BY i.patent_id) AS n
    FROM patent_inventors i
    JOIN patents p ON p.id = i.patent_id AND p.country = 'US' AND p.type = 'utility'
         AND TRY_CAST(substr(p.date, 1, 4) AS INTEGER) BETWEEN 2016 AND 2024
    JOIN k ON k.patent_id = i.patent_id
    JOIN locations l ON l.id = i.location_id AND l.country = 'US'
         AND l.latitude IS NOT NULL AND l.longitude IS NOT NULL
),
own AS (
    SELECT p.geoid AS region_id, c.class_code, sum(1.0 / (w.n * k.n_classes)) AS value
    FROM weighted w
    JOIN (SELECT DISTINCT location_id, geoid FROM pip) p USING (location_id)
    JOIN classes c USING (patent_id)
    JOIN k USING (patent_id)
    GROUP BY 1, 2
),
shares AS (
    SELECT *, value / sum(value) OVER (PARTITION BY region_id) * 100 AS share,
           sum(value) OVER (PARTITION BY class_code) / sum(value) OVER () * 100 AS overall
    FROM own
)
SELECT region_id, (SELECT min(name) FROM region_boundaries b WHERE b.geoid = region_id) AS region_name,
       class_code, value, share, share / overall AS quotient
FROM shares
