WITH entry AS (
    SELECT *, unnest([3, 4, 5, 6]) AS i,
           unnest(['count_goal', 'count_projection', 'amount_goal', 'amount_projection']) AS measure
    FROM daily_data WHERE dated[1] = read_at::DATE
    UNION ALL BY NAME
    SELECT *, unnest([4, 5, 6, 7, 8, 9, 11]) AS i,
           unnest(['count_goal', 'count_adjusted', 'amount_goal', 'amount_adjusted',
                   'officers_goal', 'officers_adjusted', 'growth_adjusted']) AS measure
    FROM (FROM monthly_data
          QUALIFY cell[1] = first(cell[1]) OVER (PARTITION BY read_at ORDER BY row_no))
), stripped AS (SELECT *, replace(translate(cell[i], ', ', ''), 'S/', '') AS digits FROM entry)
SELECT book, read_at, row_no, cell[2] AS branch_id, measure, cell[i] AS typed,
       number[i] AS loaded_as,
       CASE WHEN NOT regexp_full_match(digits, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                 OR try_cast(digits AS DECIMAL(18,2)) IS NULL THEN 'unreadable'
            WHEN contains(typed, 'S/.') THEN 'currency_dot'
            WHEN regexp_matches(typed, ',\d\d?$') THEN 'decimal_comma' END AS doubt
FROM stripped WHERE typed <> '' AND doubt IS NOT NULL
