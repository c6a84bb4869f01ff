SELECT o.buyer_id, COUNT(*) AS orders_count
FROM order_lines o JOIN listings l USING (product_id)
WHERE o.order_status IN ('FINALIZED', 'RETURN_REJECTED')
GROUP BY o.buyer_id
ORDER BY orders_count DESC, buyer_id
LIMIT 10
