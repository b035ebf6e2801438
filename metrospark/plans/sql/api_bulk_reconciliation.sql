WITH api AS (
    SELECT patent_id, patent_date,
           CASE WHEN len(list_filter(cpc_subclass_ids, lambda s: starts_with(s, 'B64G'))) > 0 THEN 'Space' ELSE 'Aviation' END AS category
    FROM api_latest
),
bulk AS (
    SELECT c.patent_id, p.date, CASE WHEN bool_or(coalesce(starts_with(c.group_id, 'B64G'), false)) THEN 'Space' ELSE 'Aviation' END AS category
    FROM patent_cpc c LEFT JOIN patents p ON p.id = c.patent_id
    GROUP BY 1, 2 HAVING bool_or(coalesce(c.subsection_id = 'B64', false))
)
SELECT coalesce(a.patent_id, b.patent_id) AS patent_id,
       CASE WHEN b.patent_id IS NULL THEN 'api_only' WHEN a.patent_id IS NULL THEN 'bulk_only' ELSE 'both' END AS status,
       CASE WHEN a.patent_id = b.patent_id THEN a.patent_date IS NOT DISTINCT FROM b.date END AS date_agrees,
       CASE WHEN a.patent_id = b.patent_id THEN a.category = b.category END AS category_agrees
FROM api a FULL JOIN bulk b ON a.patent_id = b.patent_id
