SELECT t.ranked_on, t.user_id, t.officer, t.branch_id, t.operations, t.net_growth,
       t.insurance_sales, t.points[1] AS points_operations, t.points[2] AS points_growth,
       t.points[3] AS points_insurance, t.score, t.rank, y.rank AS previous_rank,
       CASE WHEN y.rank IS NULL THEN 'Not on yesterday''s leaderboard.'
            WHEN t.rank = 1 AND y.rank = 1 THEN 'Still the one to beat.'
            WHEN t.rank = 1 THEN 'Takes over first place.'
            WHEN y.rank > t.rank + 3 THEN 'Jumps ' || y.rank - t.rank || ' places in one day.'
            WHEN y.rank > t.rank THEN 'Up ' || y.rank - t.rank || ' since yesterday.'
            WHEN y.rank < t.rank THEN 'Down ' || t.rank - y.rank || ' since yesterday.'
            ELSE 'Stays in place ' || t.rank || '.' END AS comment
FROM standing t LEFT JOIN standing y ON y.user_id = t.user_id AND y.ranked_on = DATE '2026-11-16'
WHERE t.ranked_on = DATE '2026-11-17'
