WITH figures AS (
    SELECT d.*,
           ((pow(1 + nullif(rate, 0) / 100, term_days / 360) - 1) * balance::DOUBLE)::VARCHAR
               AS earned,
           try_cast(round(try_cast(earned AS DECIMAL(38,6)), 2) AS DECIMAL(18,2)) AS by_rate,
           (SELECT interest FROM interest_line i
            WHERE i.contract_id = d.contract_id AND due <= DATE '2026-11-17'
            ORDER BY due DESC, interest DESC LIMIT 1) AS by_schedule,
           coalesce((SELECT interest FROM interest_line i WHERE i.contract_id = d.contract_id
                     ORDER BY due, interest LIMIT 1), 0)::DECIMAL(18,2) AS legacy_interest
    FROM active_deposit d
)
SELECT contract_id, branch_id, balance AS principal,
       coalesce(by_rate, by_schedule, 0)::DECIMAL(18,2) AS interest,
       CASE WHEN by_rate IS NOT NULL THEN 'rate' WHEN by_schedule IS NOT NULL THEN 'schedule'
            ELSE 'none' END AS source,
       legacy_interest, (interest - legacy_interest)::DECIMAL(28,2) AS difference
FROM figures
