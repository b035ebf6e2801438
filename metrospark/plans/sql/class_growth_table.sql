SELECT class_code, region_id, region_name, start_value, end_value,
       round_even(cagr_raw * 10, 0) / 10 AS cagr
FROM growth_all
