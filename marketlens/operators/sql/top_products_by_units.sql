SELECT l.product_id, l.product_name, CAST(SUM(o.order_amount) AS BIGINT) AS total_orders
FROM order_lines o JOIN listings l USING (product_id)
WHERE o.order_status IN ('FINALIZED', 'RETURN_REJECTED')
  AND l.product_price BETWEEN 0 AND 999999
GROUP BY l.product_id, l.product_name
ORDER BY total_orders DESC, product_id
LIMIT 5
