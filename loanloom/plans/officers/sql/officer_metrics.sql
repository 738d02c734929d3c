SELECT user_id, officer,
       CASE WHEN branch_id IN (SELECT branch FROM known_branch) THEN branch_id
            ELSE 'Otra Agencia (' || branch_id || ')' END AS branch,
       operations, net_growth
FROM commercial_officer
JOIN (SELECT user_id, sum(operations)::BIGINT AS operations, sum(growth)::DECIMAL(28,2)
           AS net_growth
      FROM campaign_fact GROUP BY ALL) USING (user_id)
WHERE operations > 0 OR net_growth <> 0
