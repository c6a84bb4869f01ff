SELECT o.order_id, o.buyer_id, o.product_id, l.product_name, o.order_amount AS quantity,
       l.product_price AS unit_cost, CAST(o.order_amount * l.product_price AS DECIMAL(21,2)) AS total_cost,
       l.product_stock, o.payment_method, o.card_number, o.order_address AS address
FROM order_lines o JOIN listings l USING (product_id) WHERE o.order_status = 'SELECTED'
