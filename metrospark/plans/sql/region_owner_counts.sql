SELECT * FROM region_owner_rows
