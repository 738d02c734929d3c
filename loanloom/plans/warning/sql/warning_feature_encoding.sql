WITH categorised AS (
    SELECT *, [branch_id, product, member_type, activity, frequency, loan_type, restructured]
               AS codes
    FROM feature_row
), seen AS (
    SELECT DISTINCT generate_subscripts(codes, 1) AS slot, unnest(codes) AS code
    FROM categorised WHERE period = '202610'
), indicator AS (
    SELECT * FROM seen WHERE code IS NOT NULL QUALIFY code > min(code) OVER (PARTITION BY slot)
    UNION ALL SELECT unnest(range(1, 8)), NULL
)
SELECT note_id, account_id,
       [balance::DOUBLE, overdue, dpd, amount, term, rate, instalment, overdue_amount,
        nullif(income, 0), nullif(surplus, 0)]
       || [(codes[i.slot] IS NOT DISTINCT FROM i.code)::DOUBLE FOR i IN indicators] AS features
FROM (SELECT *, (SELECT list(indicator ORDER BY slot, code NULLS LAST) FROM indicator) AS indicators
      FROM categorised WHERE period = '202611')
