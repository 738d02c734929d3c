SELECT tab, read_at, row_no, stored[1] AS label, if(cleared, '', stored[2]) AS input1,
       if(cleared, '', stored[3]) AS input2, cleared
FROM (SELECT *, bool_and(cell[1] <> '' AND upper(cell[1]) NOT LIKE '%TOTAL%')
                    OVER (PARTITION BY read_at ORDER BY row_no) AS cleared
      FROM sheet_row WHERE book = 'projections')
