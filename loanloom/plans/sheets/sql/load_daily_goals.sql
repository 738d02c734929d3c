SELECT dated[1] AS goal_date, (row_number() OVER (PARTITION BY read_at ORDER BY row_no))::INT
           AS line,
       cell[2] AS branch_id, number[3] AS count_goal, number[4] AS count_projection,
       number[5] AS amount_goal, number[6] AS amount_projection
FROM daily_data
WHERE dated[1] = read_at::DATE AND dayname(read_at) <> 'Sunday' AND hour(read_at) >= 10
QUALIFY read_at = max(read_at) OVER (PARTITION BY dated[1])
