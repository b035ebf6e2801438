SELECT region_id, year, population FROM population
