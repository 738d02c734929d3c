WITH accepted AS (
    SELECT * FROM manager_data
    QUALIFY cell[1] = first(cell[1]) OVER (PARTITION BY read_at ORDER BY row_no)
)
SELECT cell[1] AS period, (row_number() OVER (PARTITION BY read_at ORDER BY row_no))::INT AS line,
       cell[2] AS branch_id, cell[4] AS name, cell[9] AS mobile, cell[10] AS personal_email,
       cell[13] AS work_email
FROM accepted QUALIFY read_at = max(read_at) OVER (PARTITION BY cell[1])
