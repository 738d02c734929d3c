SELECT b.position, DATE '2026-11-17' AS board_date, '202611' AS period, b.branch,
       count(l.note_id) AS loan_count, coalesce(sum(l.amount), 0)::DECIMAL(28,2) AS loan_amount
FROM board_line b
LEFT JOIN board_loan l
  ON b.branch IN (l.branch, 'TOTAL GENERAL') AND l.granted_on = DATE '2026-11-17'
GROUP BY b.position, b.branch
