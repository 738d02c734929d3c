WITH outcome AS (
    SELECT l.grant_period AS cohort, l.amount,
           year(l.granted_at) * 12 + month(l.granted_at) AS born,
           (SELECT min(month_no) FROM month_row r
            WHERE r.note_id = l.note_id AND r.account_id = l.account_id
              AND r.granted_at = l.granted_at AND r.dpd > 30) AS turned_bad
    FROM loan l WHERE l.grant_period BETWEEN '202512' AND '202611'
)
SELECT cohort, age::INT AS age, count(*) AS cohort_loans,
       count(*) FILTER (turned_bad <= born + age) AS bad_loans,
       coalesce(sum(amount) FILTER (turned_bad <= born + age), 0)::DECIMAL(28,2) AS bad_amount,
       bad_loans / cohort_loans AS bad_share
FROM (SELECT *, unnest(generate_series(0, 2026 * 12 + 11 - born)) AS age FROM outcome)
GROUP BY 1, 2
