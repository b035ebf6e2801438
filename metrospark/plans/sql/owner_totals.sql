SELECT category, owner, sum(records)::BIGINT AS records FROM counts WHERE owner <> '(unassigned)' GROUP BY 1, 2
