WITH per_read AS (
    SELECT * FROM promise_row
    QUALIFY row_number() OVER (PARTITION BY note_id, read_at ORDER BY tab DESC, row_no DESC) = 1
), changed AS (
    SELECT * FROM per_read
    QUALIFY [promise, promise_date] IS DISTINCT FROM
            lag([promise, promise_date]) OVER (PARTITION BY note_id ORDER BY read_at)
)
SELECT note_id, (row_number() OVER w)::INT AS version, read_at AS changed_at, promise, promise_date,
       lag(promise_date) OVER w AS previous_date
FROM changed WINDOW w AS (PARTITION BY note_id ORDER BY read_at)
