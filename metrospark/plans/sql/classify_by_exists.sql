SELECT patent_id, CASE WHEN bool_or(coalesce(starts_with(group_id, 'B64G'), false)) THEN 'Space' ELSE 'Aviation' END AS category
FROM patent_cpc GROUP BY patent_id HAVING bool_or(coalesce(subsection_id = 'B64', false))
