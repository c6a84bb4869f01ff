SELECT 'user' AS kind, reported_user_id AS target_id, COUNT(*) AS complaints FROM complaints
WHERE reported_user_id IS NOT NULL GROUP BY reported_user_id HAVING COUNT(*) >= 3
UNION ALL
SELECT 'product', reported_product_id, COUNT(*) FROM complaints
WHERE reported_product_id IS NOT NULL GROUP BY reported_product_id HAVING COUNT(*) >= 3
