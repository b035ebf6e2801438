WITH population AS (
    SELECT p.id AS patent_id, bool_or(c.subsection_id = 'B64') AS inside
    FROM patents p JOIN patent_cpc c ON c.patent_id = p.id
    WHERE p.country = 'US' AND p.type = 'utility' AND TRY_CAST(substr(p.date, 1, 4) AS INTEGER) BETWEEN 2016 AND 2024
    GROUP BY p.id
),
classes AS (
    SELECT DISTINCT patent_id, c.group_id AS class_code, inside
    FROM population JOIN patent_cpc c USING (patent_id) WHERE c.subsection_id <> 'B64'
),
counted AS (
    SELECT class_code, count(*) AS patents, count(*) FILTER (inside) AS shared, count(*) FILTER (NOT inside) AS added
    FROM classes GROUP BY 1
)
SELECT *, shared / patents * 100 AS share,
       shared / patents * 100 / nullif((SELECT count(*) FILTER (inside) / count(*) * 100 FROM population), 0) AS lift
FROM counted
