WITH found AS (
    SELECT p.*, coalesce(m.short_name, '') AS short_name,
           (SELECT CASE WHEN lower(r.promise) NOT IN ('nan', 'none') THEN r.promise END
            FROM promise_row r WHERE r.note_id = p.note_id AND r.read_at <= p.polled_at
            ORDER BY r.read_at DESC, r.tab DESC, r.row_no DESC LIMIT 1) AS typed
    FROM payment p LEFT JOIN person m USING (account_id)
), described AS (SELECT *, coalesce(typed, '') AS promise FROM found)
SELECT polled_at, note_id, detected, branch, kind, short_name, promise, paid, remaining,
       coalesce(nullif(short_name, ''), 'A borrower') || ' ' || wording
           || coalesce(' (promise: ' || nullif(promise, '') || ')', ' (no promise)') AS text
FROM described p
WHERE NOT EXISTS (
    FROM described e
    WHERE e.note_id = p.note_id AND e.detected = p.detected AND e.polled_at < p.polled_at
      AND (p.kind = 'full' OR (e.short_name = p.short_name AND e.promise = p.promise
                               AND e.paid = p.paid AND e.remaining = p.remaining)))
