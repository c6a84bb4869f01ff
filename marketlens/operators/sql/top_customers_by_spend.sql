SELECT o.buyer_id, a.username, CAST(SUM(o.order_amount * l.product_price) AS DECIMAL(31,2)) AS total_spent
FROM order_lines o JOIN listings l USING (product_id) JOIN accounts a ON a.user_id = o.buyer_id
WHERE o.order_status IN ('FINALIZED', 'RETURN_REJECTED')
GROUP BY o.buyer_id, a.username
ORDER BY total_spent DESC, buyer_id
LIMIT 10
