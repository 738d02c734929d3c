WITH finding AS (
    SELECT 'no_own_loan' AS check_name, l.note_id IS NULL AS bad
    FROM month_row LEFT JOIN loan l USING (note_id, account_id, granted_at)
    UNION ALL SELECT 'no_member', m.account_id IS NULL
    FROM month_row LEFT JOIN members m USING (account_id)
    UNION ALL SELECT 'no_officer', o.officer_id IS NULL
    FROM month_row LEFT JOIN officers o USING (officer_id)
    UNION ALL SELECT 'no_product', p.product_code IS NULL
    FROM month_row LEFT JOIN products p USING (product_code)
    UNION ALL SELECT 'repeated_month', count(*) OVER (PARTITION BY note_id, period) > 1
    FROM month_row
    UNION ALL SELECT 'reused_note', count(*) OVER (PARTITION BY note_id) > 1 FROM loan
    UNION ALL SELECT 'several_applications',
                     (SELECT count(*) FROM granted_application a WHERE a.note_id = l.note_id) > 1
    FROM loan l
    UNION ALL SELECT 'no_schedule', contract_id NOT IN (SELECT contract_id FROM interest_line)
    FROM deposits
    UNION ALL SELECT 'no_deposit', contract_id NOT IN (SELECT contract_id FROM deposits)
    FROM deposit_schedule
)
SELECT check_name, count(bad) AS checked_rows, count(*) FILTER (bad) AS bad_rows
FROM unnest(['no_own_loan', 'no_member', 'no_officer', 'no_product', 'repeated_month',
             'reused_note', 'several_applications', 'no_schedule', 'no_deposit']) c(check_name)
LEFT JOIN finding USING (check_name)
GROUP BY check_name
