SELECT o.buyer_id, COUNT(*) AS lines, CAST(SUM(o.order_amount * l.product_price) AS DECIMAL(31,2)) AS cart_total
FROM order_lines o JOIN listings l USING (product_id) WHERE o.order_status = 'SELECTED'
GROUP BY o.buyer_id
