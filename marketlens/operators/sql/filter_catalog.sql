SELECT product_id, product_name, product_type, product_price FROM listings
WHERE is_deleted = false AND lower(rtrim(product_type)) = 'ceramics'
  AND product_price BETWEEN 10.00 AND 50.00
