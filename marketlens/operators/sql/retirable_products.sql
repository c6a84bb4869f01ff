SELECT product_id, seller_id, is_deleted FROM listings l
WHERE NOT EXISTS (SELECT 1 FROM order_lines o WHERE o.product_id = l.product_id
  AND o.order_status NOT IN ('FINALIZED', 'RETURN_FINALIZED', 'REJECTED', 'RETURN_REJECTED'))
