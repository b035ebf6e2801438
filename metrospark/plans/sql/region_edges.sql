-- Every polygon edge of every region, and a brute-force strict point-in-polygon
-- test of every located point against every edge whose y-range holds it.
polys AS (
    SELECT geoid, CASE WHEN length(geoid) >= 5 THEN geoid ELSE lpad(geoid, 5, '0') END AS region_id,
           CASE json_extract_string(geometry, '$.type')
                WHEN 'Polygon' THEN [TRY_CAST(json_extract(geometry, '$.coordinates') AS DOUBLE[][][])]
                WHEN 'MultiPolygon' THEN TRY_CAST(json_extract(geometry, '$.coordinates') AS DOUBLE[][][][])
           END AS parts
    FROM region_boundaries
),
part_rows AS (SELECT geoid, region_id, p, parts[p] AS rings FROM polys, generate_series(1, len(parts)) g(p)),
ring_rows AS (SELECT geoid, region_id, p, rings[r] AS ring FROM part_rows, generate_series(1, len(rings)) g(r)),
edges AS (
    SELECT geoid, region_id, p, ring[i][1] AS x1, ring[i][2] AS y1, ring[i + 1][1] AS x2, ring[i + 1][2] AS y2
    FROM ring_rows, generate_series(1, len(ring) - 1) g(i)
),
pip_tests AS (
    SELECT l.id AS location_id, e.geoid, e.region_id, e.p,
           sum(CASE WHEN (e.y1 > l.latitude) <> (e.y2 > l.latitude)
                     AND l.longitude < e.x1 + (l.latitude - e.y1) * (e.x2 - e.x1) / (e.y2 - e.y1)
                    THEN 1 ELSE 0 END) AS crossings,
           bool_or((e.x2 - e.x1) * (l.latitude - e.y1) - (e.y2 - e.y1) * (l.longitude - e.x1) = 0
                   AND l.longitude BETWEEN least(e.x1, e.x2) AND greatest(e.x1, e.x2)) AS on_edge
    FROM locations l JOIN edges e
      ON l.latitude BETWEEN least(e.y1, e.y2) AND greatest(e.y1, e.y2)
    WHERE l.longitude IS NOT NULL
    GROUP BY 1, 2, 3, 4
),
pip AS (SELECT DISTINCT location_id, geoid, region_id FROM pip_tests WHERE crossings % 2 = 1 AND NOT on_edge)
