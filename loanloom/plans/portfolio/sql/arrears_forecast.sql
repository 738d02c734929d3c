WITH RECURSIVE stated AS (
    SELECT *, CASE WHEN balance > 0 THEN status ELSE 'closed' END AS state FROM labelled_main_row
), chance AS (
    SELECT r.branch, r.state, n.state AS target,
           count(*) / sum(count(*)) OVER (PARTITION BY r.branch, r.state) AS share
    FROM stated r JOIN stated n ON n.note_id = r.note_id AND n.month_no = r.month_no + 1
    WHERE r.period < '202610' AND r.state <> 'closed' GROUP BY r.branch, r.state, n.state
), mix(branch, months_ahead, state, notes) AS (
    SELECT branch, 0, state, count(*)::DOUBLE
    FROM stated WHERE period = '202610' AND state <> 'closed' GROUP BY branch, state
    UNION ALL
    SELECT branch, months_ahead + 1, coalesce(target, state), sum(notes * coalesce(share, 1))
    FROM mix LEFT JOIN chance USING (branch, state) WHERE months_ahead < 12 GROUP BY 1, 2, 3
), grid AS (
    SELECT *, unnest(['1. Al Día', '2. Mora Temprana', '3. Mora Potencial', 'closed']) AS state
    FROM (SELECT DISTINCT branch, months_ahead FROM mix WHERE months_ahead > 0)
)
SELECT grid.*, coalesce(notes, 0) AS expected_notes
FROM grid LEFT JOIN mix USING (branch, months_ahead, state)
