SELECT r.officer_id,
       (row_number() OVER (PARTITION BY r.officer_id ORDER BY r.balance DESC, r.note_id))::INT
           AS position,
       r.note_id, r.account_id, m.member, r.balance, r.dpd,
       coalesce(r.overdue * l.instalment::DECIMAL(28,2), 0)::DECIMAL(28,2) AS overdue_amount,
       m.phones
FROM main_row r
LEFT JOIN loan l USING (note_id, account_id, granted_at)
LEFT JOIN person m USING (account_id)
WHERE r.period = '202611' AND r.officer_id IS NOT NULL
  AND r.balance > 0 AND r.overdue > 0 AND r.dpd > 0
QUALIFY position <= 10
