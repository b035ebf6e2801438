-- Every owner of a region's recent patents, by the API record of each patent.
api_owners AS (
    SELECT patent_id, list_sort(assignee_organizations, 'ASC', 'NULLS FIRST')[1] AS owner FROM api_latest
),
owner_sums AS (
    SELECT p.geoid AS region_id, w.category, o.owner, round_even(sum(1.0 / w.n) * 1000, 0) / 1000 AS value
    FROM weighted w JOIN (SELECT DISTINCT location_id, geoid FROM pip) p USING (location_id)
    JOIN api_owners o USING (patent_id) WHERE o.owner <> '' GROUP BY 1, 2, 3
),
region_owner_rows AS (
    SELECT s.region_id, nm.region_name, s.category,
           row_number() OVER (PARTITION BY s.region_id, s.category ORDER BY s.value DESC, s.owner)::INTEGER AS rank,
           s.owner, s.value
    FROM owner_sums s LEFT JOIN region_names nm ON nm.geoid = s.region_id
)
