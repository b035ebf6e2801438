WITH parts AS (
    SELECT *, trim(regexp_replace(upper(regexp_extract(name, '^[^-–,]*')), '[^A-Z0-9]+', ' ', 'g')) AS city,
           list_filter(string_split(trim(regexp_replace(upper(regexp_extract(name, ',([^,]*)$', 1)), '[^A-Z0-9]+', ' ', 'g')), ' '),
                       lambda w: regexp_full_match(w, '[A-Z]{2}')) AS states
    FROM (
        SELECT 'area' AS side, id_code, region_id AS id, regional_title AS name, has_boundary
        FROM (SELECT DISTINCT id_code, regional_title, region_id, has_boundary FROM named WHERE matched_by = 'code')
        UNION ALL
        SELECT 'boundary', NULL, geoid, bname, true FROM boundary_ids
    )
),
found AS (
    SELECT a.id_code, a.name, b.id AS candidate_id, b.name AS candidate_name
    FROM parts a JOIN parts b ON a.city = b.city AND list_has_any(a.states, b.states)
    WHERE a.side = 'area' AND b.side = 'boundary' AND a.city <> ''
)
SELECT a.id_code, a.name AS regional_title, a.id AS resolved_id, f.candidate_id, f.candidate_name,
       CASE WHEN f.candidate_id IS NULL THEN 'no_candidate' WHEN f.candidate_id = a.id THEN 'confirmed'
            WHEN a.has_boundary THEN 'conflict' ELSE 'suggested' END AS verdict
FROM parts a LEFT JOIN found f ON f.id_code = a.id_code AND f.name = a.name
WHERE a.side = 'area'
