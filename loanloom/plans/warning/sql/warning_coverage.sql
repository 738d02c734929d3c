SELECT s.branch, count(*) AS notes, sum(r.balance)::DECIMAL(28,2) AS balance,
       count(a.first_alert) AS warned_notes,
       sum(if(a.first_alert IS NULL, 0, r.balance))::DECIMAL(28,2) AS warned_balance,
       warned_notes / notes AS warned_share, avg(DATE '2026-11-17' - a.first_alert)
           AS mean_lead_days
FROM main_row r
JOIN staff s USING (officer_id)
LEFT JOIN alerted_note a ON a.note_id = r.note_id AND a.first_alert < DATE '2026-11-01'
WHERE r.period = '202611' AND r.balance > 0 AND s.analyst AND r.status = '3. Mora Potencial'
GROUP BY s.branch
