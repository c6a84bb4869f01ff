SELECT o.order_id, o.buyer_id, o.product_id, l.seller_id, l.product_type, o.order_date,
       o.order_amount AS units, l.product_price,
       CAST(o.order_amount * l.product_price AS DECIMAL(21,2)) AS line_total
FROM order_lines o JOIN listings l USING (product_id)
WHERE o.order_status IN ('FINALIZED', 'RETURN_REJECTED')
