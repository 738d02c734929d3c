WITH borrower AS (
    SELECT period, officer_id, account_id, sum(balance) AS exposure
    FROM main_row WHERE balance > 0 AND officer_id IS NOT NULL GROUP BY ALL
), ordered AS (
    SELECT *, row_number() OVER w AS place, sum(exposure) OVER w AS reached,
           sum(exposure) OVER (PARTITION BY period, officer_id) AS total
    FROM borrower WINDOW w AS (PARTITION BY period, officer_id ORDER BY exposure DESC, account_id)
)
SELECT period, officer_id, count(*) AS borrowers, sum(exposure)::DECIMAL(28,2) AS balance,
       arg_min(account_id, place) AS top_account,
       (sum(exposure) FILTER (place <= 10))::DOUBLE / balance::DOUBLE AS top_10_share,
       min(place) FILTER (2 * reached >= total) AS borrowers_for_half,
       median(exposure::DOUBLE) AS median_exposure
FROM ordered GROUP BY period, officer_id
