WITH previous AS (
    SELECT l.*, (SELECT max(w.balance) FROM worklist_row w WHERE w.note_id = l.note_id) AS remaining
    FROM listed_note l
    WHERE polled_at = (SELECT max(polled_at) FROM poll) AND EXISTS (FROM worklist_row)
), entries AS (
    SELECT 'worklist' AS section, branch, note_id, balance, NULL::DECIMAL(18,2) AS paid
    FROM worklist_row WHERE branch <> 'Otra Agencia'
    UNION ALL
    SELECT 'full', branch, note_id, NULL, NULL FROM previous WHERE remaining IS NULL
    UNION ALL
    SELECT 'partial', branch, note_id, remaining, balance - remaining
    FROM previous WHERE remaining < balance
)
SELECT e.*, coalesce(p.promise, '') AS promise, coalesce(p.promise_date, '') AS promise_date,
       e.note_id IN (SELECT note_id FROM alert) AS warned
FROM entries e LEFT JOIN current_promise p USING (note_id)
