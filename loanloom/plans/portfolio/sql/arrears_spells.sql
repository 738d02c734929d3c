WITH late AS (
    SELECT *, coalesce(month_no - lag(month_no) OVER (PARTITION BY note_id
               ORDER BY period) > 1, true)
                  AS starts
    FROM main_row WHERE balance > 0 AND overdue > 0 AND dpd > 0
), spell AS (
    SELECT note_id, min(period) AS first_period, max(period) AS last_period, count(*)::INT
               AS months,
           max(dpd) AS max_dpd, arg_min(balance, period) AS entry_balance, max(month_no) AS ended
    FROM (SELECT *, sum(starts::INT) OVER (PARTITION BY note_id ORDER BY period) AS run FROM late)
    GROUP BY note_id, run
)
SELECT s.* EXCLUDE (ended),
       CASE WHEN last_period >= '202611' THEN 'open' WHEN n.note_id IS NULL THEN 'missing'
            WHEN n.balance > 0 THEN 'cured' ELSE 'closed' END AS outcome
FROM spell s LEFT JOIN main_row n ON n.note_id = s.note_id AND n.month_no = s.ended + 1
