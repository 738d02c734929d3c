SELECT *, notes / sum(notes) OVER (PARTITION BY period, from_status) AS share
FROM (
    SELECT r.period, r.status AS from_status,
           CASE WHEN n.note_id IS NULL THEN 'missing' WHEN n.balance > 0 THEN n.status
                ELSE 'closed' END AS to_status,
           count(*) AS notes, sum(r.balance)::DECIMAL(28,2) AS balance
    FROM main_row r LEFT JOIN main_row n ON n.note_id = r.note_id AND n.month_no = r.month_no + 1
    WHERE r.balance > 0 AND r.period < '202611' GROUP BY 1, 2, 3
)
