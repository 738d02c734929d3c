WITH margin AS (
    SELECT period, note_id, account_id,
           CASE WHEN dpd >= 1 THEN 1.5 WHEN rate >= 45 THEN -0.5 ELSE -2 END
           + CASE WHEN income >= 1000 THEN -0.3 ELSE 0.6 END
           + CASE WHEN NOT restructured THEN -0.2 WHEN instalment < 500 THEN 0.8 ELSE 1.4 END AS z
    FROM live_row
    LEFT JOIN (SELECT note_id, max(income) AS income FROM granted_application GROUP BY ALL)
        USING (note_id)
    WHERE dpd < day(closing_day)
)
SELECT period, note_id, account_id, round(100 / (1 + exp(-z)), 2) AS probability,
       CASE WHEN probability >= 75 THEN 'ALTO' WHEN probability >= 50 THEN 'MEDIO' ELSE 'BAJO' END
           AS risk_tier
FROM margin
