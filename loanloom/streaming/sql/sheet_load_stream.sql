WITH data_row AS (
    SELECT book, read_at, row_no, stored[1:6] AS cells FROM daily_data
    UNION ALL SELECT book, read_at, row_no, stored[1:11] FROM monthly_data
    UNION ALL SELECT book, read_at, row_no, stored[1:15] FROM manager_data
), compared AS (
    SELECT *, if(content = lag(content) OVER (PARTITION BY book ORDER BY read_at),
                 'unchanged', 'loaded') AS outcome
    FROM (SELECT book, read_at, list(cells ORDER BY row_no) AS content FROM data_row GROUP BY ALL)
)
SELECT book, read_at, coalesce(len(content), 0) AS data_rows, coalesce(outcome, 'empty') AS action,
       max(read_at) FILTER (outcome = 'loaded') OVER (PARTITION BY book ORDER BY read_at)
           AS in_force
FROM (SELECT DISTINCT book, read_at FROM sheet_rows
      WHERE book IN ('daily_goals', 'monthly_goals', 'managers'))
LEFT JOIN compared USING (book, read_at)
