WITH traced AS (
    SELECT region_id, region_name, matched_by, has_boundary, COLUMNS('^count_[0-9]{4}$') FROM named WHERE class_code = '244'
),
cells AS (
    SELECT * FROM traced UNPIVOT INCLUDE NULLS (count_text FOR ycol IN (COLUMNS('^count_[0-9]{4}$')))
),
counts AS (
    SELECT *, CASE WHEN regexp_full_match(trim(replace(count_text, ',', '')), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                   THEN CAST(trim(replace(count_text, ',', '')) AS DOUBLE) ELSE 0 END AS n
    FROM cells
),
own AS (
    SELECT region_id, min(region_name) FILTER (has_boundary) AS region_name, sum(n) AS total,
           coalesce(sum(n) FILTER (matched_by = 'name'), 0) AS kept,
           coalesce(sum(n) FILTER (matched_by <> 'name'), 0) AS lost,
           bool_or(matched_by = 'name') AS survives
    FROM counts GROUP BY region_id
),
ranked AS (
    SELECT *, row_number() OVER (ORDER BY total DESC, region_id) AS rank,
           CASE WHEN survives THEN row_number() OVER (PARTITION BY survives ORDER BY kept DESC, region_id) END AS name_rank
    FROM own
)
SELECT region_id, region_name, total, kept, lost, rank, name_rank FROM ranked WHERE region_name IS NOT NULL AND lost > 0
