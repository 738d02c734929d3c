WITH goal AS (
    SELECT dated[1] AS goal_date, cell[2] AS branch, number[3] AS count_goal,
           number[5] AS amount_goal, number[6] AS amount_projection
    FROM daily_data WHERE dated[1] = read_at::DATE AND cell[2] IN (SELECT branch FROM known_branch)
    QUALIFY row_number() OVER (PARTITION BY dated[1], cell[2]
               ORDER BY read_at DESC, row_no DESC) = 1
)
SELECT *, CASE WHEN amount_goal > 0 THEN loan_amount::DOUBLE / amount_goal END AS goal_ratio,
       CASE WHEN amount_projection > 0 THEN loan_amount::DOUBLE / amount_projection END
           AS projection_ratio
FROM (SELECT g.*, count(l.note_id) AS loan_count,
             coalesce(sum(l.amount), 0)::DECIMAL(28,2) AS loan_amount
      FROM goal g LEFT JOIN board_loan l ON l.granted_on = g.goal_date AND l.branch = g.branch
      GROUP BY ALL)
