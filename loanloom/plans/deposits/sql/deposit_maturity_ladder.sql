WITH outflow AS (
    SELECT branch_id, maturity AS due, 1 AS maturing, balance AS principal, 0 AS interest
    FROM active_deposit
    UNION ALL
    SELECT branch_id, due, 0, 0, interest
    FROM active_deposit JOIN (SELECT DISTINCT * FROM interest_line) USING (contract_id)
    WHERE due BETWEEN DATE '2026-11-17' AND maturity
), monthly AS (
    SELECT branch_id, strftime(due, '%Y%m') AS due_period, sum(maturing)::BIGINT AS maturing,
           sum(principal)::DECIMAL(28,2) AS principal, sum(interest)::DECIMAL(28,2) AS interest
    FROM outflow GROUP BY ALL
)
SELECT *, (sum(principal + interest) OVER (PARTITION BY branch_id ORDER BY due_period)
          )::DECIMAL(28,2) AS cumulative_outflow
FROM monthly
