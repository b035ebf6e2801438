-- The conformed all-class panel: statistical-area lines, name-first crosswalk,
-- one row per line and year, counts coerced to numbers (bad cells become 0).
norm_names AS (
    SELECT trim(regexp_replace(upper(name), '[^A-Z0-9]+', ' ', 'g')) AS nkey, max(geoid) AS nid
    FROM region_boundaries GROUP BY 1
),
boundary_ids AS (SELECT geoid, min(name) AS bname FROM region_boundaries GROUP BY geoid),
kept AS (
    SELECT *, regexp_replace(id_code, '^\s+|\s+$', '', 'g') AS tid
    FROM class_report
    WHERE coalesce(contains(regional_level, 'Statistical Area'), false)
      AND coalesce(regexp_full_match(regexp_replace(id_code, '^\s+|\s+$', '', 'g'), '[0-9]+'), false)
),
coded AS (
    SELECT *, CASE WHEN length(tid) >= 5 THEN right(tid, 5) ELSE lpad(tid, 5, '0') END AS code_id,
           trim(regexp_replace(upper(regional_title), '[^A-Z0-9]+', ' ', 'g')) AS nkey
    FROM kept
),
resolved AS (
    SELECT c.*, coalesce(n.nid, o.new_code, c.code_id) AS region_id,
           CASE WHEN n.nid IS NOT NULL THEN 'name' ELSE 'code' END AS matched_by
    FROM coded c
    LEFT JOIN code_overrides o ON o.old_code = c.code_id
    LEFT JOIN norm_names n ON n.nkey = c.nkey
),
named AS (
    SELECT r.*, coalesce(b.bname, r.regional_title) AS region_name, b.geoid IS NOT NULL AS has_boundary
    FROM resolved r LEFT JOIN boundary_ids b ON b.geoid = r.region_id
),
wide AS (
    SELECT region_id, region_name, class_code, regional_level, COLUMNS('^count_[0-9]{4}$') FROM named
),
long_rows AS (
    SELECT * FROM wide UNPIVOT INCLUDE NULLS (count_text FOR ycol IN (COLUMNS('^count_[0-9]{4}$')))
),
panel AS (
    SELECT region_id, region_name, CAST(right(ycol, 4) AS INTEGER) AS year,
           CASE WHEN regexp_full_match(regexp_replace(replace(count_text, ',', ''), '^\s+|\s+$', '', 'g'),
                                       '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN CAST(regexp_replace(replace(count_text, ',', ''), '^\s+|\s+$', '', 'g') AS DOUBLE)
                ELSE 0.0 END AS value,
           class_code,
           CASE class_code WHEN '244' THEN 'Aeronautics and Astronautics'
                           WHEN '060' THEN 'Power plants (propulsion)'
                           WHEN '701' THEN 'Data processing: vehicles/navigation'
                           ELSE class_code END AS class_label,
           'Aeronautics & Astronautics' AS category,
           regional_level AS level
    FROM long_rows
),
core AS (SELECT * FROM panel WHERE class_code = '244')
