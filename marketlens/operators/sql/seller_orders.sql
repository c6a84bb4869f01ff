SELECT l.seller_id, o.order_id, o.order_status, o.order_amount, o.order_date, o.order_address,
       a.username AS buyer_username, l.product_name,
       CAST(o.order_amount * l.product_price AS DECIMAL(21,2)) AS line_total
FROM order_lines o JOIN listings l USING (product_id) JOIN shops s ON s.user_id = l.seller_id
JOIN accounts a ON a.user_id = o.buyer_id
WHERE o.order_status <> 'SELECTED'
