WITH observed AS (
    SELECT r.period, unnest(['balance', 'dpd', 'amount', 'rate', 'term']) AS feature,
           unnest([r.balance::DOUBLE, r.dpd, l.amount, l.rate, l.term]) AS x
    FROM main_row r JOIN loan l USING (note_id, account_id, granted_at)
    WHERE r.balance > 0 AND r.dpd < day(r.closing_day)
), pooled AS (
    SELECT period, feature, x, 1 AS own FROM observed WHERE period <> '202512'
    UNION ALL
    SELECT p.period, feature, x, 0
    FROM observed b JOIN (SELECT DISTINCT period FROM observed) p ON p.period <> b.period
    WHERE b.period = '202512'
), gap AS (
    SELECT period, feature,
           abs(sum(own) OVER upto / nullif(sum(own) OVER everything, 0)
               - sum(1 - own) OVER upto / nullif(sum(1 - own) OVER everything, 0)) AS width
    FROM pooled WHERE x IS NOT NULL
    WINDOW everything AS (PARTITION BY period, feature),
           upto AS (PARTITION BY period, feature ORDER BY x)
)
SELECT * FROM (SELECT period, feature, count(x) AS value_count,
                      count(*) FILTER (x IS NULL) / count(*) AS null_share
               FROM observed WHERE period <> '202512' GROUP BY ALL)
LEFT JOIN (SELECT period, feature, max(width) AS drift FROM gap GROUP BY ALL)
    USING (period, feature)
