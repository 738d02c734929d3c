WITH board AS (
    SELECT r.published_at, b.branch, count(l.note_id) AS loan_count,
           coalesce(sum(l.amount), 0)::DECIMAL(28,2) AS loan_amount
    FROM generate_series(TIMESTAMP '2026-11-17 08:00:00', TIMESTAMP '2026-11-17 21:58:00',
                         INTERVAL 2 MINUTE) r(published_at)
    JOIN board_line b ON true
    LEFT JOIN (SELECT * FROM board_loan WHERE granted_on = DATE '2026-11-17') l
      ON b.branch IN (l.branch, 'TOTAL GENERAL') AND l.posted_at <= r.published_at
    GROUP BY ALL
), compared AS (
    SELECT *, coalesce(loan_count - lag(loan_count) OVER w, 0) AS delta_count,
           coalesce(loan_amount - lag(loan_amount) OVER w, 0)::DECIMAL(28,2) AS delta_amount
    FROM board WINDOW w AS (PARTITION BY branch ORDER BY published_at)
)
SELECT *, CASE WHEN delta_count > 0 OR delta_amount > 0
               THEN '+' || delta_count || ' -> ' || replace(delta_amount::VARCHAR, '.', ',')
               ELSE '' END AS delta_label
FROM compared
QUALIFY bool_or(delta_count <> 0 OR delta_amount <> 0) OVER (PARTITION BY published_at)
     OR published_at = TIMESTAMP '2026-11-17 08:00:00'
