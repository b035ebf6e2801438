SELECT region_id, region_name, year, value, class_code, class_label, category, level FROM panel
