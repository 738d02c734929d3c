SELECT period, level, CASE WHEN level = 'total' THEN 'ALL' ELSE r.branch END AS branch,
       CASE WHEN level = 'product' THEN coalesce(r.product_code, 'none') ELSE 'ALL' END
           AS product_code,
       count(*) AS notes, sum(r.balance)::DECIMAL(28,2) AS balance,
       sum(if(status = '2. Mora Temprana', r.balance, 0))::DECIMAL(28,2) AS early_balance,
       sum(if(status = '3. Mora Potencial', r.balance, 0))::DECIMAL(28,2) AS potential_balance,
       sum(if(dpd > 150, r.balance, 0))::DECIMAL(28,2) AS balance_150,
       potential_balance::DOUBLE / sum(r.balance)::DOUBLE AS potential_share
FROM (SELECT *, unnest(['product', 'branch', 'total']) AS level FROM labelled_main_row) r
WHERE r.balance > 0 GROUP BY 1, 2, 3, 4
