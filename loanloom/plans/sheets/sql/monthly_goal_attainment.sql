WITH goal AS (
    SELECT cell[1] AS period, cell[2] AS branch, number[5] AS count_goal, number[7] AS amount_goal
    FROM monthly_data
    WHERE regexp_full_match(cell[1], '\d{4}(0[1-9]|1[0-2])')
      AND cell[2] IN (SELECT branch FROM known_branch)
    QUALIFY row_number() OVER (PARTITION BY cell[1], cell[2] ORDER BY read_at DESC, row_no DESC) = 1
), in_charge AS (
    SELECT cell[1] AS period, cell[2] AS branch, last(cell[4] ORDER BY read_at, row_no) AS manager
    FROM manager_data GROUP BY ALL
), progress AS (
    SELECT grant_period AS period, branch, granted_on, amount,
           sum(amount) OVER (PARTITION BY grant_period, branch ORDER BY granted_on) AS so_far
    FROM board_loan WHERE granted_on <= DATE '2026-11-17'
)
SELECT period, branch, manager, count_goal, amount_goal, count(granted_on) AS loan_count,
       coalesce(sum(amount), 0)::DECIMAL(28,2) AS loan_amount,
       CASE WHEN amount_goal > 0 THEN loan_amount::DOUBLE / amount_goal END AS goal_ratio,
       min(granted_on) FILTER (amount_goal > 0 AND so_far >= amount_goal) AS reached_on
FROM goal LEFT JOIN in_charge USING (period, branch) LEFT JOIN progress USING (period, branch)
GROUP BY period, branch, manager, count_goal, amount_goal
