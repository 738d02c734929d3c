WITH manager_line AS (
    SELECT * FROM (
        SELECT * FROM manager_data
        QUALIFY cell[1] = first(cell[1]) OVER (PARTITION BY read_at ORDER BY row_no)
    ) WHERE cell[1] = '202611' QUALIFY read_at = max(read_at) OVER ()
),
granted_today AS (SELECT * FROM board_loan WHERE granted_on = DATE '2026-11-17'),
best AS (
    SELECT branch_id AS branch, first(user_id ORDER BY rank, user_id) AS user_id, min(rank) AS rank
    FROM standing WHERE ranked_on = DATE '2026-11-17' GROUP BY branch_id
)
SELECT b.branch,
       coalesce((SELECT last(cell[3] ORDER BY read_at, tab, row_no) FROM monthly_data
                 WHERE cell[2] = b.branch AND cell[3] <> ''), b.branch) AS branch_name,
       (SELECT last(cell[4] ORDER BY row_no) FROM manager_line WHERE cell[2] = b.branch) AS manager,
       (SELECT count(*) FROM granted_today WHERE branch = b.branch) AS loan_count,
       (SELECT coalesce(sum(amount), 0) FROM granted_today
        WHERE branch = b.branch)::DECIMAL(28,2) AS loan_amount,
       (SELECT count(*) FROM placement p JOIN staff s USING (officer_id)
        WHERE s.active AND s.branch = b.branch AND p.product_code IN ('42', '44')
          AND p.granted_on BETWEEN DATE '2026-11-01' AND DATE '2026-11-17') AS inclusive_count,
       (SELECT count(*) FROM worklist_row WHERE branch = b.branch) AS worklist_rows,
       (SELECT coalesce(sum(balance), 0) FROM worklist_row
        WHERE branch = b.branch)::DECIMAL(28,2) AS worklist_balance,
       (SELECT count(*) FROM feature_row
        WHERE period = '202611' AND score >= 75 AND branch = b.branch) AS alert_rows,
       (SELECT coalesce(sum(balance), 0) FROM live_row
        WHERE period = '202611' AND branch = b.branch)::DECIMAL(28,2) AS portfolio_balance,
       (SELECT coalesce(sum(balance), 0) FROM active_deposit
        WHERE branch_id = b.branch)::DECIMAL(28,2) AS deposit_principal,
       best.user_id AS best_user_id, best.rank AS best_rank
FROM known_branch b LEFT JOIN best USING (branch)
