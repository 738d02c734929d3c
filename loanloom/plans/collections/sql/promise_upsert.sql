SELECT note_id, promise, promise_date, promised_for, read_at AS updated_at FROM current_promise
