-- Report tables cut out of archived HTML pages: per page with '<table', the
-- table with most th/td cells (first on ties), its first row holding th cells
-- as header, and every later row as a data row of cleaned cell texts.
html_tables AS (
    SELECT page_id, class_code, captured_at,
           regexp_extract_all(html, '(?s)<table\b[^>]*>(.*?)</table>', 1) AS tabs
    FROM report_pages WHERE contains(html, '<table')
),
html_best AS (
    SELECT page_id, class_code, captured_at,
           tabs[list_position(counts, list_max(counts))] AS best
    FROM (SELECT *, [len(regexp_extract_all(t, '(?s)<t[hd]\b[^>]*>(.*?)</t[hd]>', 0)) FOR t IN tabs] AS counts
          FROM html_tables)
),
html_row_lists AS (
    SELECT page_id, class_code, captured_at, rws,
           list_position([regexp_matches(r, '<th\b') FOR r IN rws], true) AS h
    FROM (SELECT *, regexp_extract_all(best, '(?s)<tr\b[^>]*>(.*?)</tr>', 1) AS rws FROM html_best)
),
html_cells AS (
    SELECT page_id, class_code, captured_at, i - h AS row_number,
           [regexp_replace(replace(replace(replace(replace(replace(
                regexp_replace(c, '<[^>]*>', '', 'g'),
                '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&amp;', '&'),
                '^\s+|\s+$', '', 'g')
            FOR c IN regexp_extract_all(rws[h], '(?s)<t[hd]\b[^>]*>(.*?)</t[hd]>', 1)] AS header,
           [regexp_replace(replace(replace(replace(replace(replace(
                regexp_replace(c, '<[^>]*>', '', 'g'),
                '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&amp;', '&'),
                '^\s+|\s+$', '', 'g')
            FOR c IN regexp_extract_all(rws[i], '(?s)<t[hd]\b[^>]*>(.*?)</t[hd]>', 1)] AS cells
    FROM html_row_lists, generate_series(h + 1, len(rws)::BIGINT) g(i)
    WHERE h > 0
)
