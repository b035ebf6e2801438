WITH classes AS (SELECT DISTINCT patent_id, group_id AS class_code FROM patent_cpc WHERE subsection_id = 'B64'),
k AS (SELECT patent_id, count(*) AS n_classes FROM classes GROUP BY patent_id)
SELECT p.geoid AS region_id, nm.region_name, w.year, c.class_code,
       CASE c.class_code
            WHEN 'B64B' THEN 'Lighter-than-air aircraft'
            WHEN 'B64C' THEN 'Aeroplanes; helicopters'
            WHEN 'B64D' THEN 'Equipment for aircraft'
            WHEN 'B64F' THEN 'Ground or aircraft-carrier installations'
            WHEN 'B64U' THEN 'Unmanned aerial vehicles'
            WHEN 'B64G' THEN 'Cosmonautics; vehicles/equipment'
            ELSE c.class_code END AS class_label,
       CASE WHEN starts_with(c.class_code, 'B64G') THEN 'Space' ELSE 'Aviation' END AS category,
       round_even(sum(1.0 / (w.n * k.n_classes)) * 1000, 0) / 1000 AS value
FROM weighted w
JOIN (SELECT DISTINCT location_id, geoid FROM pip) p USING (location_id)
JOIN classes c USING (patent_id)
JOIN k USING (patent_id)
LEFT JOIN region_names nm ON nm.geoid = p.geoid
GROUP BY 1, 2, 3, 4
