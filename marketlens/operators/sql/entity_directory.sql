SELECT 'user' AS kind, user_id AS id, username AS name FROM accounts
UNION ALL SELECT 'seller', user_id, business_name FROM shops
UNION ALL SELECT 'product', product_id, product_name FROM listings
