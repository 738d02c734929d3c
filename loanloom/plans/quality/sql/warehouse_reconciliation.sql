WITH core AS (
    SELECT user_id, grant_period AS period, count(*) AS n, sum(amount) AS total
    FROM (SELECT DISTINCT note_id, account_id, granted_at, grant_period, amount, user_id
          FROM placement JOIN staff USING (officer_id)
          WHERE granted_on <= DATE '2026-11-17' AND user_id IS NOT NULL)
    GROUP BY ALL
), fact AS (
    SELECT trim(user_id, ' ') AS user_id, period, sum(operations) AS n, sum(disbursed) AS total
    FROM officer_facts WHERE officer_facts.fact = 'flow' GROUP BY 1, 2
)
SELECT user_id, period, coalesce(core.n, 0) AS core_operations,
       coalesce(fact.n, 0)::BIGINT AS fact_operations,
       coalesce(core.total, 0)::DECIMAL(28,2) AS core_disbursed,
       coalesce(fact.total, 0)::DECIMAL(28,2) AS fact_disbursed,
       CASE sign(fact_operations - core_operations) WHEN -1 THEN 'warehouse_short'
            WHEN 1 THEN 'warehouse_over' ELSE 'amount' END AS issue
FROM core FULL JOIN fact USING (user_id, period)
WHERE core_operations <> fact_operations OR core_disbursed <> fact_disbursed
