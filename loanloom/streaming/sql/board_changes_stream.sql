WITH shown AS (
    SELECT granted_on AS board_date, branch, coalesce(amount, 0) AS amount,
           time_bucket(INTERVAL 2 MINUTE, posted_at - INTERVAL 1 MICROSECOND) + INTERVAL 2 MINUTE
               AS tick
    FROM board_loan WHERE posted_at::DATE <= granted_on
), running AS (
    SELECT DISTINCT board_date, branch, tick, count(*) OVER w AS loan_count,
           (sum(amount) OVER w)::DECIMAL(28,2) AS loan_amount
    FROM shown WINDOW w AS (PARTITION BY board_date, branch ORDER BY tick)
)
SELECT *, coalesce(loan_count - lag(loan_count) OVER w, 0) AS delta_count,
       coalesce(loan_amount - lag(loan_amount) OVER w, 0)::DECIMAL(28,2) AS delta_amount
FROM running WINDOW w AS (PARTITION BY board_date, branch ORDER BY tick)
