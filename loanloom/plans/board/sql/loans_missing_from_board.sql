SELECT l.note_id, l.account_id, l.granted_at, l.posted_at, l.amount,
       CASE WHEN l.product_code IS NULL OR l.product_code = '52' THEN 'product'
            WHEN count(p.note_id) = 0 THEN 'no_snapshot'
            WHEN count(*) FILTER (s.credit_officer) = 0 THEN 'officer'
            WHEN count(*) FILTER (s.credit_officer AND s.branch <> 'Otra Agencia') = 0 THEN 'branch'
            WHEN l.posted_at::DATE > l.granted_at::DATE THEN 'late' END AS reason
FROM loan l
LEFT JOIN placement p USING (note_id, account_id, granted_at)
LEFT JOIN staff s USING (officer_id)
WHERE l.granted_on BETWEEN DATE '2025-12-01' AND DATE '2026-11-17'
GROUP BY l.note_id, l.account_id, l.granted_at, l.posted_at, l.amount, l.product_code
HAVING reason IS NOT NULL
