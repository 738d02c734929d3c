SELECT polled_at, note_id, account_id, branch, kind, previous_balance, paid, remaining FROM payment
