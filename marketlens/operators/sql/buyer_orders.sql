SELECT o.buyer_id, o.order_id, o.order_status, o.order_amount, o.order_date, o.product_id,
       l.product_name, s.business_name, CAST(o.order_amount * l.product_price AS DECIMAL(21,2)) AS line_total
FROM order_lines o JOIN listings l USING (product_id) JOIN shops s ON s.user_id = l.seller_id
