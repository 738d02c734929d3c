SELECT read_at, user_id, count(*) AS insurance_sales, count(DISTINCT name) AS names_used
FROM sale WHERE user_id IS NOT NULL GROUP BY ALL
