WITH votes AS (
    SELECT lower(trim(l.city)) AS city, lower(trim(l.state)) AS state, k.geoid, count(*) AS n
    FROM locations l JOIN (SELECT DISTINCT location_id, geoid FROM pip) k ON k.location_id = l.id
    WHERE l.country = 'US' AND l.state IS NOT NULL GROUP BY 1, 2, 3
),
places AS (SELECT city, state, arg_min(geoid, (-n, geoid)) AS region_id FROM votes GROUP BY 1, 2),
picked AS (
    SELECT patent_id, CAST(substr(patent_date, 1, 4) AS INTEGER) AS year, inventor_cities, inventor_states,
           CASE WHEN len(list_filter(cpc_subclass_ids, lambda s: starts_with(s, 'B64G'))) > 0 THEN 'Space' ELSE 'Aviation' END AS category
    FROM api_latest
    WHERE coalesce(regexp_full_match(patent_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}'), false)
      AND CAST(try_strptime(patent_date, '%Y-%m-%d') AS DATE) BETWEEN DATE '2016-01-01' AND DATE '2024-12-31'
      AND len(list_filter(cpc_subclass_ids, lambda s: starts_with(s, 'B64'))) > 0
),
people AS (
    SELECT patent_id, year, category, lower(trim(inventor_cities[i])) AS city, lower(trim(inventor_states[i])) AS state
    FROM picked, generate_series(1, len(inventor_cities)) g(i)
    WHERE inventor_cities[i] IS NOT NULL AND inventor_states[i] IS NOT NULL
),
shares AS (SELECT *, count(*) OVER (PARTITION BY patent_id) AS n FROM people)
SELECT p.region_id, (SELECT min(name) FROM region_boundaries b WHERE b.geoid = p.region_id) AS region_name,
       s.year, s.category, round_even(sum(1.0 / s.n) * 1000, 0) / 1000 AS value
FROM shares s JOIN places p USING (city, state) GROUP BY 1, 2, 3, 4
