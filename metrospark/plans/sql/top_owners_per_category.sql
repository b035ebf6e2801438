SELECT category, rank::INTEGER AS rank, owner, records FROM (
    SELECT category, owner, records,
           row_number() OVER (PARTITION BY category ORDER BY records DESC, owner) AS rank
    FROM (SELECT category, owner, sum(records)::BIGINT AS records FROM counts
          WHERE owner <> '(unassigned)' GROUP BY 1, 2)
) WHERE rank <= 10
