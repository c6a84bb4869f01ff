SELECT product_id, product_name FROM listings
WHERE is_deleted = false AND lower(product_name) LIKE lower('%STONEWARE M_G%')
