WITH shaped AS (
    SELECT region_id, name AS region_name,
           [[[{'x': v[1], 'y': v[2]} FOR v IN ring] FOR ring IN part] FOR part IN parts] AS parts,
           flatten(flatten(parts)) AS verts
    FROM (SELECT p.region_id, b.name, p.parts FROM polys p JOIN region_boundaries b USING (geoid))
)
SELECT region_id, region_name, parts,
       list_min([v[1] FOR v IN verts]) AS min_x, list_min([v[2] FOR v IN verts]) AS min_y,
       list_max([v[1] FOR v IN verts]) AS max_x, list_max([v[2] FOR v IN verts]) AS max_y
FROM shaped
