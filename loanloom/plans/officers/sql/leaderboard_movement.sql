SELECT t.ranked_on, t.user_id, t.score, t.rank, y.rank AS previous_rank,
       y.rank - t.rank AS movement,
       CASE WHEN movement IS NULL THEN 'new' WHEN t.rank = 1 AND movement = 0 THEN 'held_first'
            WHEN t.rank = 1 THEN 'reached_first' WHEN movement > 3 THEN 'surged'
            WHEN movement > 0 THEN 'up' WHEN movement < 0 THEN 'down' ELSE 'steady' END AS trend
FROM standing t
LEFT JOIN standing y
  ON y.user_id = t.user_id AND y.ranked_on = t.ranked_on - 1 AND y.read_at IS NOT NULL
WHERE t.read_at IS NOT NULL
