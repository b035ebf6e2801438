SELECT year, category, sum(records)::BIGINT AS records FROM counts GROUP BY 1, 2
