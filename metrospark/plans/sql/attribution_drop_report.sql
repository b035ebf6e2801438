WITH tagged AS (
    SELECT s.patent_id,
           CASE WHEN l.id IS NULL THEN 'no_location'
                WHEN l.country IS NULL OR l.country <> 'US' THEN 'non_us'
                WHEN l.latitude IS NULL OR l.longitude IS NULL THEN 'no_coordinates'
                WHEN NOT EXISTS (SELECT 1 FROM pip WHERE pip.location_id = s.location_id) THEN 'outside_regions'
                ELSE 'attributed' END AS reason
    FROM scoped s LEFT JOIN locations l ON l.id = s.location_id
),
counted AS (
    SELECT *, count_if(reason IN ('outside_regions', 'attributed')) OVER (PARTITION BY patent_id) AS n
    FROM tagged
)
SELECT reason, count(*)::BIGINT AS rows,
       CASE WHEN reason IN ('outside_regions', 'attributed') THEN sum(1.0 / n) END AS weight
FROM counted GROUP BY reason
