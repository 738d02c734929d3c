WITH part AS (
    SELECT branch, unnest(['today', 'yesterday']) AS section,
           unnest([DATE '2026-11-17', DATE '2026-11-16']) AS detected
    FROM known_branch
), feed_line AS (
    SELECT *, 1 AS slot, 'heading' AS line_type,
           'Payments ' || section || strftime(detected, ' (%d/%m)') AS text
    FROM part
    UNION ALL BY NAME
    SELECT part.*, 2 AS slot, polled_at, note_id, kind,
           CASE WHEN note_id IS NULL THEN 'placeholder' ELSE 'payment' END AS line_type,
           coalesce('Note ' || note_id || ' ' || wording, 'No payments.') AS text
    FROM part LEFT JOIN payment USING (branch, detected)
    UNION ALL BY NAME
    SELECT *, 3 AS slot, 'blank' AS line_type, '' AS text FROM part WHERE section = 'today'
)
SELECT branch,
       row_number() OVER (PARTITION BY branch ORDER BY detected DESC, slot, polled_at, note_id)
           AS line_no,
       section, line_type, note_id, kind, text
FROM feed_line
