SELECT l.seller_id, o.order_id, o.product_id, l.product_name, l.product_price, o.finalized_date
FROM order_lines o JOIN listings l USING (product_id) WHERE o.order_status = 'FINALIZED'
