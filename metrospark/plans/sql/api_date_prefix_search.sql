SELECT patent_id, patent_date, assignee_organizations, inventor_cities, inventor_states, cpc_subclass_ids
FROM api_latest
WHERE coalesce(regexp_full_match(patent_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}'), false)
  AND CAST(try_strptime(patent_date, '%Y-%m-%d') AS DATE) BETWEEN DATE '2016-01-01' AND DATE '2024-12-31'
  AND len(list_filter(cpc_subclass_ids, lambda s: starts_with(s, 'B64'))) > 0
