WITH marked AS (
    SELECT *, coalesce(poll_no - lag(poll_no) OVER (PARTITION BY note_id
               ORDER BY poll_no) > 1, true)
                  AS enters
    FROM listed_note JOIN poll USING (polled_at)
)
SELECT note_id, min(polled_at) AS entered_at, max(polled_at) AS last_seen,
       last(next_poll ORDER BY poll_no) AS left_at, count(*)::INT AS polls,
       arg_min(balance, poll_no) AS entry_balance, arg_max(balance, poll_no) AS last_balance
FROM (SELECT *, sum(enters::INT) OVER (PARTITION BY note_id ORDER BY poll_no) AS stay FROM marked)
GROUP BY note_id, stay
