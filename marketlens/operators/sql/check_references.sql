SELECT 'shops' AS table_name, 'user_id' AS column_name, CAST(c.user_id AS VARCHAR) AS row_key, c.user_id AS missing_id FROM shops c WHERE c.user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM accounts p WHERE p.user_id = c.user_id)
UNION ALL
SELECT 'shoppers' AS table_name, 'user_id' AS column_name, CAST(c.user_id AS VARCHAR) AS row_key, c.user_id AS missing_id FROM shoppers c WHERE c.user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM accounts p WHERE p.user_id = c.user_id)
UNION ALL
SELECT 'order_lines' AS table_name, 'buyer_id' AS column_name, CAST(c.order_id AS VARCHAR) AS row_key, c.buyer_id AS missing_id FROM order_lines c WHERE c.buyer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM accounts p WHERE p.user_id = c.buyer_id)
UNION ALL
SELECT 'reviews' AS table_name, 'user_id' AS column_name, CAST(c.review_id AS VARCHAR) AS row_key, c.user_id AS missing_id FROM reviews c WHERE c.user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM accounts p WHERE p.user_id = c.user_id)
UNION ALL
SELECT 'favorites' AS table_name, 'user_id' AS column_name, CAST(c.user_id AS VARCHAR) || ',' || CAST(c.product_id AS VARCHAR) AS row_key, c.user_id AS missing_id FROM favorites c WHERE c.user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM accounts p WHERE p.user_id = c.user_id)
UNION ALL
SELECT 'complaints' AS table_name, 'reporting_user_id' AS column_name, CAST(c.report_id AS VARCHAR) AS row_key, c.reporting_user_id AS missing_id FROM complaints c WHERE c.reporting_user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM accounts p WHERE p.user_id = c.reporting_user_id)
UNION ALL
SELECT 'complaints' AS table_name, 'reported_user_id' AS column_name, CAST(c.report_id AS VARCHAR) AS row_key, c.reported_user_id AS missing_id FROM complaints c WHERE c.reported_user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM accounts p WHERE p.user_id = c.reported_user_id)
UNION ALL
SELECT 'listings' AS table_name, 'seller_id' AS column_name, CAST(c.product_id AS VARCHAR) AS row_key, c.seller_id AS missing_id FROM listings c WHERE c.seller_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shops p WHERE p.user_id = c.seller_id)
UNION ALL
SELECT 'photos' AS table_name, 'product_id' AS column_name, CAST(c.image_id AS VARCHAR) AS row_key, c.product_id AS missing_id FROM photos c WHERE c.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM listings p WHERE p.product_id = c.product_id)
UNION ALL
SELECT 'order_lines' AS table_name, 'product_id' AS column_name, CAST(c.order_id AS VARCHAR) AS row_key, c.product_id AS missing_id FROM order_lines c WHERE c.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM listings p WHERE p.product_id = c.product_id)
UNION ALL
SELECT 'reviews' AS table_name, 'product_id' AS column_name, CAST(c.review_id AS VARCHAR) AS row_key, c.product_id AS missing_id FROM reviews c WHERE c.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM listings p WHERE p.product_id = c.product_id)
UNION ALL
SELECT 'favorites' AS table_name, 'product_id' AS column_name, CAST(c.user_id AS VARCHAR) || ',' || CAST(c.product_id AS VARCHAR) AS row_key, c.product_id AS missing_id FROM favorites c WHERE c.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM listings p WHERE p.product_id = c.product_id)
UNION ALL
SELECT 'complaints' AS table_name, 'reported_product_id' AS column_name, CAST(c.report_id AS VARCHAR) AS row_key, c.reported_product_id AS missing_id FROM complaints c WHERE c.reported_product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM listings p WHERE p.product_id = c.reported_product_id)
