SELECT year, class_code, class_label, value FROM panel WHERE region_id = (SELECT region_id FROM leader)
