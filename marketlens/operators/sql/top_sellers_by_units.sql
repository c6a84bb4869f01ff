SELECT s.user_id AS seller_id, s.business_name, CAST(SUM(o.order_amount) AS BIGINT) AS total_sales
FROM order_lines o
JOIN listings l USING (product_id)
JOIN shops s ON s.user_id = l.seller_id
WHERE o.order_status IN ('FINALIZED', 'RETURN_REJECTED')
  AND CAST(o.order_date AS TIMESTAMP) <= TIMESTAMP '2025-01-01'
GROUP BY s.user_id, s.business_name
ORDER BY total_sales DESC, seller_id
LIMIT 5
