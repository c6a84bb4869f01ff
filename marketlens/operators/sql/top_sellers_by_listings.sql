SELECT s.user_id AS seller_id, s.business_name, COUNT(*) AS total_products
FROM listings l JOIN shops s ON s.user_id = l.seller_id
WHERE l.creation_date <= TIMESTAMP '2025-01-01'
GROUP BY s.user_id, s.business_name
ORDER BY total_products DESC, seller_id
LIMIT 1
