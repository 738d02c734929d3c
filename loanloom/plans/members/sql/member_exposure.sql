WITH owed AS (
    SELECT account_id, count(*) AS n, sum(balance) AS total FROM loan WHERE balance > 0 GROUP BY ALL
), held AS (
    SELECT account_id, count(*) AS n, sum(balance) AS total, min(maturity) AS next_maturity
    FROM active_deposit WHERE account_id IS NOT NULL GROUP BY ALL
), delay AS (
    SELECT account_id, max(dpd) AS worst_dpd
    FROM month_row WHERE period = '202611' AND balance > 0 GROUP BY ALL
)
SELECT account_id, member, coalesce(owed.n, 0) AS open_loans,
       coalesce(owed.total, 0)::DECIMAL(28,2) AS loan_balance,
       coalesce(held.n, 0) AS active_deposits,
       coalesce(held.total, 0)::DECIMAL(28,2) AS deposit_balance,
       (loan_balance - deposit_balance)::DECIMAL(28,2) AS net_exposure, next_maturity, worst_dpd
FROM owed FULL JOIN held USING (account_id)
LEFT JOIN person USING (account_id) LEFT JOIN delay USING (account_id)
