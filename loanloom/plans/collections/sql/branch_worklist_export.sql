SELECT branch, row_number() OVER (PARTITION BY branch ORDER BY balance DESC, note_id) AS line,
       note_id, account_id, coalesce(member, '') AS member, balance, dpd
FROM listed_note LEFT JOIN person USING (account_id)
WHERE polled_at = (SELECT max(polled_at) FROM poll) AND branch <> 'Otra Agencia'
