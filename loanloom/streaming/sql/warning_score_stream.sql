SELECT period, note_id, max(score) AS probability, count(*) AS alert_rows FROM alert GROUP BY ALL
