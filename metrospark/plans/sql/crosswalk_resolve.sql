SELECT DISTINCT id_code, regional_title, region_id, region_name, matched_by, has_boundary FROM named
