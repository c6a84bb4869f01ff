SELECT 'accounts' AS table_name, 'user_id:required' AS rule, CAST(user_id AS VARCHAR) AS row_key FROM accounts WHERE user_id IS NULL
UNION ALL
SELECT 'accounts' AS table_name, 'username:required' AS rule, CAST(user_id AS VARCHAR) AS row_key FROM accounts WHERE username IS NULL
UNION ALL
SELECT 'accounts' AS table_name, 'name:required' AS rule, CAST(user_id AS VARCHAR) AS row_key FROM accounts WHERE name IS NULL
UNION ALL
SELECT 'accounts' AS table_name, 'surname:required' AS rule, CAST(user_id AS VARCHAR) AS row_key FROM accounts WHERE surname IS NULL
UNION ALL
SELECT 'accounts' AS table_name, 'email:required' AS rule, CAST(user_id AS VARCHAR) AS row_key FROM accounts WHERE email IS NULL
UNION ALL
SELECT 'accounts' AS table_name, 'balance:required' AS rule, CAST(user_id AS VARCHAR) AS row_key FROM accounts WHERE balance IS NULL
UNION ALL
SELECT 'shops' AS table_name, 'user_id:required' AS rule, CAST(user_id AS VARCHAR) AS row_key FROM shops WHERE user_id IS NULL
UNION ALL
SELECT 'shops' AS table_name, 'tax_number:required' AS rule, CAST(user_id AS VARCHAR) AS row_key FROM shops WHERE tax_number IS NULL
UNION ALL
SELECT 'shops' AS table_name, 'business_name:required' AS rule, CAST(user_id AS VARCHAR) AS row_key FROM shops WHERE business_name IS NULL
UNION ALL
SELECT 'listings' AS table_name, 'product_id:required' AS rule, CAST(product_id AS VARCHAR) AS row_key FROM listings WHERE product_id IS NULL
UNION ALL
SELECT 'listings' AS table_name, 'product_price:required' AS rule, CAST(product_id AS VARCHAR) AS row_key FROM listings WHERE product_price IS NULL
UNION ALL
SELECT 'listings' AS table_name, 'product_name:required' AS rule, CAST(product_id AS VARCHAR) AS row_key FROM listings WHERE product_name IS NULL
UNION ALL
SELECT 'listings' AS table_name, 'product_stock:required' AS rule, CAST(product_id AS VARCHAR) AS row_key FROM listings WHERE product_stock IS NULL
UNION ALL
SELECT 'listings' AS table_name, 'creation_date:required' AS rule, CAST(product_id AS VARCHAR) AS row_key FROM listings WHERE creation_date IS NULL
UNION ALL
SELECT 'listings' AS table_name, 'last_update_date:required' AS rule, CAST(product_id AS VARCHAR) AS row_key FROM listings WHERE last_update_date IS NULL
UNION ALL
SELECT 'listings' AS table_name, 'seller_id:required' AS rule, CAST(product_id AS VARCHAR) AS row_key FROM listings WHERE seller_id IS NULL
UNION ALL
SELECT 'order_lines' AS table_name, 'order_id:required' AS rule, CAST(order_id AS VARCHAR) AS row_key FROM order_lines WHERE order_id IS NULL
UNION ALL
SELECT 'order_lines' AS table_name, 'order_status:required' AS rule, CAST(order_id AS VARCHAR) AS row_key FROM order_lines WHERE order_status IS NULL
UNION ALL
SELECT 'order_lines' AS table_name, 'order_amount:required' AS rule, CAST(order_id AS VARCHAR) AS row_key FROM order_lines WHERE order_amount IS NULL
UNION ALL
SELECT 'order_lines' AS table_name, 'order_address:required' AS rule, CAST(order_id AS VARCHAR) AS row_key FROM order_lines WHERE order_address IS NULL
UNION ALL
SELECT 'order_lines' AS table_name, 'buyer_id:required' AS rule, CAST(order_id AS VARCHAR) AS row_key FROM order_lines WHERE buyer_id IS NULL
UNION ALL
SELECT 'order_lines' AS table_name, 'product_id:required' AS rule, CAST(order_id AS VARCHAR) AS row_key FROM order_lines WHERE product_id IS NULL
UNION ALL
SELECT 'reviews' AS table_name, 'review_id:required' AS rule, CAST(review_id AS VARCHAR) AS row_key FROM reviews WHERE review_id IS NULL
UNION ALL
SELECT 'reviews' AS table_name, 'user_id:required' AS rule, CAST(review_id AS VARCHAR) AS row_key FROM reviews WHERE user_id IS NULL
UNION ALL
SELECT 'reviews' AS table_name, 'product_id:required' AS rule, CAST(review_id AS VARCHAR) AS row_key FROM reviews WHERE product_id IS NULL
UNION ALL
SELECT 'reviews' AS table_name, 'post_date:required' AS rule, CAST(review_id AS VARCHAR) AS row_key FROM reviews WHERE post_date IS NULL
UNION ALL
SELECT 'complaints' AS table_name, 'report_id:required' AS rule, CAST(report_id AS VARCHAR) AS row_key FROM complaints WHERE report_id IS NULL
UNION ALL
SELECT 'complaints' AS table_name, 'reporting_user_id:required' AS rule, CAST(report_id AS VARCHAR) AS row_key FROM complaints WHERE reporting_user_id IS NULL
UNION ALL
SELECT 'complaints' AS table_name, 'report_date:required' AS rule, CAST(report_id AS VARCHAR) AS row_key FROM complaints WHERE report_date IS NULL
UNION ALL
SELECT 'accounts', 'username:length', CAST(user_id AS VARCHAR) FROM accounts WHERE length(username) > 255
UNION ALL
SELECT 'accounts', 'name:length', CAST(user_id AS VARCHAR) FROM accounts WHERE length(name) > 255
UNION ALL
SELECT 'accounts', 'surname:length', CAST(user_id AS VARCHAR) FROM accounts WHERE length(surname) > 255
UNION ALL
SELECT 'accounts', 'email:length', CAST(user_id AS VARCHAR) FROM accounts WHERE length(email) > 255
UNION ALL
SELECT 'accounts', 'contact_info_address:length', CAST(user_id AS VARCHAR) FROM accounts WHERE length(contact_info_address) > 255
UNION ALL
SELECT 'accounts', 'contact_info_phone_no:length', CAST(user_id AS VARCHAR) FROM accounts WHERE length(contact_info_phone_no) > 20
UNION ALL
SELECT 'shops', 'tax_number:length', CAST(user_id AS VARCHAR) FROM shops WHERE length(tax_number) > 255
UNION ALL
SELECT 'shops', 'business_address:length', CAST(user_id AS VARCHAR) FROM shops WHERE length(business_address) > 255
UNION ALL
SELECT 'shops', 'business_name:length', CAST(user_id AS VARCHAR) FROM shops WHERE length(business_name) > 255
UNION ALL
SELECT 'listings', 'product_name:length', CAST(product_id AS VARCHAR) FROM listings WHERE length(product_name) > 255
UNION ALL
SELECT 'listings', 'product_type:length', CAST(product_id AS VARCHAR) FROM listings WHERE length(product_type) > 100
UNION ALL
SELECT 'listings', 'product_brand:length', CAST(product_id AS VARCHAR) FROM listings WHERE length(product_brand) > 100
UNION ALL
SELECT 'listings', 'product_size:length', CAST(product_id AS VARCHAR) FROM listings WHERE length(product_size) > 50
UNION ALL
SELECT 'order_lines', 'order_address:length', CAST(order_id AS VARCHAR) FROM order_lines WHERE length(order_address) > 255
UNION ALL
SELECT 'order_lines', 'card_number:length', CAST(order_id AS VARCHAR) FROM order_lines WHERE length(card_number) > 255
UNION ALL
SELECT 'listings', 'product_gender:enum', CAST(product_id AS VARCHAR) FROM listings WHERE product_gender NOT IN ('male','female','unisex adult','unisex kid','boy','girl','unisex')
UNION ALL
SELECT 'order_lines', 'order_status:enum', CAST(order_id AS VARCHAR) FROM order_lines WHERE order_status NOT IN ('SELECTED','PAYMENT','ORDERED','SHIPPED','FINALIZED','RETURNED','RETURN_FINALIZED','RETURN_REJECTED','REJECTED')
UNION ALL
SELECT 'order_lines', 'payment_method:enum', CAST(order_id AS VARCHAR) FROM order_lines WHERE payment_method NOT IN ('BALANCE','CARD')
UNION ALL
SELECT 'complaints', 'report_reason:enum', CAST(report_id AS VARCHAR) FROM complaints WHERE report_reason NOT IN ('inappropriate','false_information','spam','other')
UNION ALL
SELECT 'accounts', 'balance:range', CAST(user_id AS VARCHAR) FROM accounts WHERE balance < 0
UNION ALL
SELECT 'listings', 'product_stock:range', CAST(product_id AS VARCHAR) FROM listings WHERE product_stock < 0
UNION ALL
SELECT 'reviews', 'star_count:range', CAST(review_id AS VARCHAR) FROM reviews WHERE star_count NOT BETWEEN 1 AND 5
