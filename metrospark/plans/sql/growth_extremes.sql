WITH g AS (SELECT * FROM growth_all WHERE class_code = '244')
SELECT DISTINCT region_id, region_name, start_value, end_value, round_even(cagr_raw * 10, 0) / 10 AS cagr
FROM (
    (SELECT * FROM g ORDER BY cagr_raw DESC, region_id, region_name LIMIT 12)
    UNION ALL
    (SELECT * FROM g ORDER BY cagr_raw ASC, region_id DESC, region_name DESC LIMIT 12)
)
