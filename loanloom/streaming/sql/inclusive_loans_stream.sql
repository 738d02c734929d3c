SELECT p.grant_period AS period, b.branch, count(*) FILTER (s.branch = b.branch) AS inclusive_count
FROM placement p JOIN staff s USING (officer_id) JOIN known_branch b ON true
WHERE p.product_code IN ('42', '44') AND p.granted_on <= DATE '2026-11-17'
  AND s.active AND s.branch <> 'Otra Agencia'
GROUP BY p.grant_period, b.branch
