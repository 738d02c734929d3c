WITH promised AS (
    SELECT note_id, promised_for, min(read_at) AS first_seen
    FROM promise_row WHERE promised_for IS NOT NULL GROUP BY ALL
), followed AS (
    SELECT *, (SELECT min(p.polled_at) FROM payment p
               WHERE p.note_id = promised.note_id AND p.polled_at > first_seen) AS paid_at
    FROM promised
)
SELECT *, CASE WHEN paid_at::DATE <= promised_for THEN 'kept'
               WHEN paid_at IS NOT NULL THEN 'late'
               WHEN promised_for >= DATE '2026-11-17' THEN 'pending'
               ELSE 'broken' END AS outcome
FROM followed
