WITH worked AS (
    SELECT polled_at::DATE AS day, officer_id, count(DISTINCT note_id) AS notes
    FROM listed_note GROUP BY ALL
), daily AS (
    SELECT day, officer_id, coalesce(max(notes), 0) AS listed_notes,
           count(*) FILTER (kind = 'full') AS full_payments,
           count(*) FILTER (kind = 'partial') AS partial_payments,
           coalesce(sum(previous_balance) FILTER (kind = 'full'), 0)::DECIMAL(28,2) AS cleared,
           coalesce(sum(paid), 0)::DECIMAL(28,2) AS paid
    FROM worked FULL JOIN (SELECT *, detected AS day FROM payment) USING (day, officer_id)
    GROUP BY day, officer_id
)
SELECT *, (sum(cleared + paid) OVER (PARTITION BY officer_id, date_trunc('month', day) ORDER BY day)
          )::DECIMAL(28,2) AS month_to_date
FROM daily
