WITH first_data AS (
    SELECT book, read_at, arg_min(cell[1], row_no) AS period
    FROM (FROM monthly_data UNION ALL BY NAME FROM manager_data) GROUP BY book, read_at
)
SELECT book, tab, read_at, row_no,
       CASE book
           WHEN 'daily_goals' THEN
               CASE WHEN cell[1] = '' THEN 'blank' WHEN upper(cell[1]) LIKE '%TOTAL%' THEN 'total'
                    WHEN list_contains(cell[2:6], '') THEN 'incomplete'
                    WHEN dated[1] IS DISTINCT FROM read_at::DATE THEN 'off_date' ELSE 'ok' END
           WHEN 'monthly_goals' THEN
               CASE WHEN row_no = total_row THEN 'total' WHEN row_no > total_row THEN 'below_total'
                    WHEN cell[2] = '' THEN 'blank' WHEN cell[1] <> period THEN 'off_period'
                    ELSE 'ok' END
           ELSE CASE WHEN cell[1] = '' THEN 'blank' WHEN upper(cell[1]) LIKE '%JEFE%' THEN 'chief'
                     WHEN cell[1] <> period THEN 'off_period' ELSE 'ok' END
       END AS verdict
FROM typed_row LEFT JOIN goals_total USING (read_at) LEFT JOIN first_data USING (book, read_at)
WHERE book IN ('daily_goals', 'monthly_goals', 'managers')
