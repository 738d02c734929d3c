SELECT p.polled_at, p.note_id, p.officer_id, p.previous_balance AS balance,
       CASE WHEN r.note_id IS NULL THEN 'gone'
            WHEN r.balance IS NULL OR r.balance <= 0 THEN 'no_balance'
            WHEN NOT r.potential THEN 'caught_up'
            ELSE 'officer' END AS cause,
       (SELECT min(l.polled_at) FROM listed_note l
        WHERE l.note_id = p.note_id AND l.polled_at > p.polled_at) AS returned_at
FROM payment p LEFT JOIN poll_row r USING (note_id, polled_at)
WHERE p.kind = 'full'
