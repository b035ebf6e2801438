SELECT region_id, region_name,
       coalesce(sum(CASE WHEN category = 'Aviation' THEN value END), 0) AS aviation,
       coalesce(sum(CASE WHEN category = 'Space' THEN value END), 0) AS space,
       coalesce(sum(CASE WHEN category = 'Space' THEN value END), 0)
         / nullif(coalesce(sum(CASE WHEN category = 'Aviation' THEN value END), 0)
                  + coalesce(sum(CASE WHEN category = 'Space' THEN value END), 0), 0) * 100 AS space_share
FROM split GROUP BY 1, 2
