SELECT o.order_date, CAST(SUM(o.order_amount * l.product_price) AS DECIMAL(31,2)) AS total_revenue
FROM order_lines o JOIN listings l USING (product_id)
WHERE o.order_status IN ('FINALIZED', 'RETURN_REJECTED')
GROUP BY o.order_date
ORDER BY o.order_date NULLS FIRST
LIMIT 10
