SELECT polled_at, note_id, detected, branch, kind, paid, remaining
FROM payment p
WHERE NOT EXISTS (
    FROM payment e
    WHERE e.note_id = p.note_id AND e.detected = p.detected AND e.polled_at < p.polled_at
      AND (p.kind = 'full' OR (e.paid = p.paid AND e.remaining = p.remaining)))
