SELECT b.position, b.branch,
       (SELECT count(*) FROM placement p JOIN staff s USING (officer_id)
        WHERE s.active AND s.branch = b.branch AND p.product_code IN ('42', '44')
          AND p.granted_on BETWEEN DATE '2026-11-01' AND DATE '2026-11-17') AS inclusive_count
FROM known_branch b
