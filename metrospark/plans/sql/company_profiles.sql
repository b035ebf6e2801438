WITH keyed AS (
    SELECT *, trim(regexp_replace(lower(owner), '[^\p{L}\p{Nd}]+', ' ', 'g')) AS k
    FROM national WHERE owner <> '(unassigned)'
),
spelled AS (SELECT k, owner, sum(records) AS n FROM keyed WHERE k <> '' GROUP BY 1, 2),
named AS (
    SELECT k, count(*) AS spellings, first(owner ORDER BY n DESC, owner) AS company FROM spelled GROUP BY k
),
per_year AS (SELECT k, year, sum(records) AS n FROM keyed GROUP BY 1, 2),
years AS (
    SELECT k, min(year) AS first_year, max(year) AS last_year, first(year ORDER BY n DESC, year) AS peak_year
    FROM per_year GROUP BY k
),
kinds AS (
    SELECT k, coalesce(sum(records) FILTER (category = 'Aviation'), 0)::BIGINT AS aviation,
           coalesce(sum(records) FILTER (category = 'Space'), 0)::BIGINT AS space
    FROM keyed GROUP BY k
),
here AS (
    SELECT trim(regexp_replace(lower(owner), '[^\p{L}\p{Nd}]+', ' ', 'g')) AS k, region_id, region_name,
           round_even(sum(value) * 1000, 0) / 1000 AS value
    FROM region_owner_rows GROUP BY 1, 2, 3
),
homes AS (
    SELECT k, first(region_id ORDER BY value DESC, region_id) AS home_id,
           first(region_name ORDER BY value DESC, region_id) AS home_name
    FROM here GROUP BY k
)
SELECT company, spellings, aviation, space,
       row_number() OVER (ORDER BY aviation + space DESC, company)::INTEGER AS rank,
       first_year, last_year, peak_year, home_id, home_name
FROM named JOIN years USING (k) JOIN kinds USING (k) LEFT JOIN homes USING (k)
