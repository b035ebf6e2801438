WITH scoped AS (
    SELECT CAST(substr(CAST(grant_date AS VARCHAR), 1, 4) AS INTEGER) AS year,
           CASE WHEN len(list_filter(cpc, lambda c: starts_with(c.code, 'B64G'))) > 0 THEN 'Space' ELSE 'Aviation' END AS category,
           CASE WHEN len(assignee_harmonized) IS NULL OR len(assignee_harmonized) = 0 THEN '(unassigned)'
                WHEN list_sort([a.name FOR a IN assignee_harmonized], 'ASC', 'NULLS FIRST')[1] IS NULL THEN '(unassigned)'
                WHEN list_sort([a.name FOR a IN assignee_harmonized], 'ASC', 'NULLS FIRST')[1] = '' THEN '(unassigned)'
                ELSE list_sort([a.name FOR a IN assignee_harmonized], 'ASC', 'NULLS FIRST')[1] END AS owner
    FROM publications
    WHERE country_code = 'US' AND grant_date > 0
      AND len(list_filter(cpc, lambda c: starts_with(c.code, 'B64'))) > 0
),
counts AS (
    SELECT year, category, owner, count(*)::BIGINT AS records FROM scoped
    WHERE year BETWEEN 1976 AND 2024 GROUP BY 1, 2, 3
)
