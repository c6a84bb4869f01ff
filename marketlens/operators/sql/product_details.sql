SELECT l.product_id, l.product_name, l.is_deleted, l.product_price, l.product_description,
       l.product_stock, s.business_name, s.is_verified, l.seller_id
FROM listings l JOIN shops s ON s.user_id = l.seller_id
