SELECT note_id, (SELECT max(closing_day) FROM alert a WHERE a.note_id = n.note_id) AS last_alert,
       probability AS shown_probability, current_probability,
       if(current_probability >= 50, 'MEDIO', 'BAJO') AS current_tier
FROM alerted_note n
JOIN (SELECT note_id, max(score) AS current_probability
      FROM live_row WHERE period = '202611' AND dpd < 17 GROUP BY note_id) USING (note_id)
WHERE current_probability < 75
