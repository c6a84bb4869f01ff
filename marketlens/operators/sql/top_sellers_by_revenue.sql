SELECT s.user_id AS seller_id, s.business_name,
       CAST(SUM(o.order_amount * l.product_price) AS DECIMAL(31,2)) AS total_revenue
FROM order_lines o
JOIN listings l USING (product_id)
JOIN shops s ON s.user_id = l.seller_id
WHERE o.order_status IN ('FINALIZED', 'RETURN_REJECTED')
  AND CAST(o.order_date AS TIMESTAMP) BETWEEN TIMESTAMP '2025-01-01' - INTERVAL 365 DAY
                                         AND TIMESTAMP '2025-01-01'
GROUP BY s.user_id, s.business_name
ORDER BY total_revenue DESC, seller_id
LIMIT 3
