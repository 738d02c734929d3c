WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY book, read_at ORDER BY row_no) AS line
    FROM sheet_row WHERE book IN ('monthly_goals', 'managers')
), extent AS (
    SELECT read_at,
           CASE WHEN arg_min(cell[1], line) = '202611' THEN 0
                ELSE coalesce(min(line) FILTER (cell[2] = '' OR upper(cell[2]) LIKE '%TOTAL%') - 1,
                              count(*)) END AS n
    FROM numbered WHERE book = 'monthly_goals' GROUP BY read_at
), marked AS (
    SELECT *, coalesce(line <= n, false) AS rolled FROM numbered LEFT JOIN extent USING (read_at)
)
SELECT book, tab, read_at, row_no,
       CASE WHEN book = 'managers' THEN [if(rolled, '202611', stored[1])] || stored[2:15]
            WHEN rolled THEN ['202611'] || stored[2:3] || repeat([''], 8)
            ELSE stored[1:11] END AS cells,
       rolled
FROM marked
