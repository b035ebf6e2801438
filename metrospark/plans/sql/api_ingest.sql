SELECT fetched_at, patent_id, patent_date, assignee_organizations, inventor_cities,
       inventor_states, cpc_subclass_ids
FROM api_latest
