WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY note_id ORDER BY period)
              - row_number() OVER (PARTITION BY note_id, officer_id ORDER BY period) AS run
    FROM main_row WHERE officer_id IS NOT NULL
), assignment AS (
    SELECT note_id, min(period) AS from_period, officer_id, max(period) AS last_period,
           first(dpd ORDER BY period) AS handover_dpd
    FROM numbered GROUP BY note_id, officer_id, run
)
SELECT * EXCLUDE (handover_dpd), lead(from_period) OVER w AS until_period,
       lag(officer_id) OVER w AS previous_officer_id, handover_dpd
FROM assignment WINDOW w AS (PARTITION BY note_id ORDER BY from_period)
