WITH counted AS (SELECT * FROM board_loan WHERE posted_at::DATE <= granted_on)
SELECT granted_on AS board_date, b.branch,
       count(*) FILTER (b.branch IN (l.branch, 'TOTAL GENERAL')) AS loan_count,
       coalesce(sum(amount) FILTER (b.branch IN (l.branch, 'TOTAL GENERAL')), 0)::DECIMAL(28,2)
           AS loan_amount
FROM counted l JOIN board_line b ON true GROUP BY granted_on, b.branch
