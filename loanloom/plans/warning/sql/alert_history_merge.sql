SELECT note_id, probability, first_alert FROM alerted_note
