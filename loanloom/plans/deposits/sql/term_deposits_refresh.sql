-- Every column but the load time.
WITH priced AS (
    SELECT d.*, coalesce((SELECT interest FROM interest_line i WHERE i.contract_id = d.contract_id
                          ORDER BY due, interest LIMIT 1), 0)::DECIMAL(18,2) AS interest
    FROM active_deposit d
), implied AS (
    SELECT *, (pow(1 + interest::DOUBLE / balance::DOUBLE, 360 / nullif(term_days, 0)) - 1) * 100
                  AS yearly
    FROM priced
)
SELECT branch_id, account_id,
       trim(coalesce(surname1, '') || ' ' || coalesce(surname2, ''), ' ') || ', '
           || trim(coalesce(given, ''), ' ') AS member,
       contract_id, balance AS principal,
       coalesce(nullif(rate, 0), CASE WHEN isfinite(yearly) THEN round(yearly, 4) END, 0) AS rate,
       interest, opened, term_days, maturity
FROM implied LEFT JOIN members USING (account_id)
