WITH latest AS (
    SELECT class_code, arg_max(page_id, (captured_at, page_id)) AS page_id
    FROM html_tables GROUP BY class_code
),
mapped AS (
    SELECT c.class_code,
           nullif(CASE WHEN list_position(header, 'U.S. Regional Level') > 0
                       THEN cells[list_position(header, 'U.S. Regional Level')] END, '') AS regional_level,
           CASE WHEN list_position(header, 'ID Code') > 0 THEN cells[list_position(header, 'ID Code')] END AS id_code,
           CASE WHEN list_position(header, 'U.S. Regional Title') > 0
                THEN cells[list_position(header, 'U.S. Regional Title')] END AS regional_title,
           header, cells
    FROM html_cells c JOIN latest l USING (page_id, class_code)
),
long_html AS (
    SELECT class_code, regional_level, id_code, regional_title,
           CAST(header[j] AS INTEGER) AS year, cells[j] AS count_text
    FROM mapped, generate_series(1, len(header)::BIGINT) g(j)
    WHERE regexp_full_match(header[j], '[0-9]{4}')
),
kept AS (
    SELECT *, regexp_replace(id_code, '^\s+|\s+$', '', 'g') AS tid FROM long_html
    WHERE coalesce(contains(regional_level, 'Statistical Area'), false)
      AND coalesce(regexp_full_match(regexp_replace(id_code, '^\s+|\s+$', '', 'g'), '[0-9]+'), false)
),
coded AS (
    SELECT *, CASE WHEN length(tid) >= 5 THEN right(tid, 5) ELSE lpad(tid, 5, '0') END AS code_id,
           trim(regexp_replace(upper(regional_title), '[^A-Z0-9]+', ' ', 'g')) AS nkey
    FROM kept
),
resolved AS (
    SELECT c.*, coalesce(n.nid, o.new_code, c.code_id) AS region_id
    FROM coded c
    LEFT JOIN code_overrides o ON o.old_code = c.code_id
    LEFT JOIN (SELECT trim(regexp_replace(upper(name), '[^A-Z0-9]+', ' ', 'g')) AS nkey, max(geoid) AS nid
               FROM region_boundaries GROUP BY 1) n ON n.nkey = c.nkey
)
SELECT r.region_id, coalesce(b.bname, r.regional_title) AS region_name, r.year,
       CASE WHEN regexp_full_match(regexp_replace(replace(count_text, ',', ''), '^\s+|\s+$', '', 'g'),
                                   '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN CAST(regexp_replace(replace(count_text, ',', ''), '^\s+|\s+$', '', 'g') AS DOUBLE)
            ELSE 0.0 END AS value,
       r.class_code,
       CASE r.class_code WHEN '244' THEN 'Aeronautics and Astronautics'
                         WHEN '060' THEN 'Power plants (propulsion)'
                         WHEN '701' THEN 'Data processing: vehicles/navigation'
                         ELSE r.class_code END AS class_label,
       'Aeronautics & Astronautics' AS category, r.regional_level AS level
FROM resolved r LEFT JOIN (SELECT geoid, min(name) AS bname FROM region_boundaries GROUP BY geoid) b
     ON b.geoid = r.region_id
