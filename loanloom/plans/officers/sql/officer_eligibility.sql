SELECT s.officer_id, user_id, branch_id, branch, active, credit_officer, analyst,
       count(r.note_id) AS loan_rows, coalesce(sum(r.balance), 0)::DECIMAL(28,2) AS balance
FROM staff s
LEFT JOIN month_row r ON r.officer_id = s.officer_id AND r.period = '202611' AND r.balance > 0
GROUP BY ALL
