SELECT r.note_id, r.officer_id, coalesce(s.branch, 'Otra Agencia') AS branch, r.balance, r.dpd,
       CASE WHEN s.analyst IS NOT TRUE THEN 'no_analyst'
            WHEN r.account_id NOT IN (SELECT account_id FROM members) THEN 'no_member'
            WHEN r.note_id NOT IN (SELECT note_id FROM loan WHERE balance > 0) THEN 'no_open_loan'
            WHEN r.dpd IS NULL THEN 'delay_unknown'
            WHEN r.dpd >= 17 AND coalesce(r.overdue, 0) <= 0 THEN 'late_without_instalment'
            WHEN r.dpd >= 17 AND NOT s.credit_officer THEN 'no_credit_officer' END AS reason
FROM main_row r LEFT JOIN staff s USING (officer_id)
WHERE r.period = '202611' AND r.balance > 0 AND reason IS NOT NULL
