WITH accepted AS (
    SELECT * FROM monthly_data
    QUALIFY cell[1] = first(cell[1]) OVER (PARTITION BY read_at ORDER BY row_no) AND cell[1] <> ''
)
SELECT cell[1] AS period, (row_number() OVER (PARTITION BY read_at ORDER BY row_no))::INT AS line,
       cell[2] AS branch_id, number[4] AS count_goal, number[5] AS count_adjusted,
       number[6] AS amount_goal, number[7] AS amount_adjusted, number[8] AS officers_goal,
       number[9] AS officers_adjusted, number[11] AS growth_adjusted
FROM accepted QUALIFY read_at = max(read_at) OVER (PARTITION BY cell[1])
