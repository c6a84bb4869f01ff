SELECT 'accounts' AS table_name, 'user_id' AS column_name, CAST(user_id AS VARCHAR) AS value, COUNT(*) AS rows FROM accounts WHERE CAST(user_id AS VARCHAR) IS NOT NULL GROUP BY 3 HAVING COUNT(*) > 1
UNION ALL
SELECT 'accounts' AS table_name, 'username' AS column_name, lower(rtrim(username)) AS value, COUNT(*) AS rows FROM accounts WHERE lower(rtrim(username)) IS NOT NULL GROUP BY 3 HAVING COUNT(*) > 1
UNION ALL
SELECT 'accounts' AS table_name, 'email' AS column_name, lower(rtrim(email)) AS value, COUNT(*) AS rows FROM accounts WHERE lower(rtrim(email)) IS NOT NULL GROUP BY 3 HAVING COUNT(*) > 1
UNION ALL
SELECT 'shops' AS table_name, 'user_id' AS column_name, CAST(user_id AS VARCHAR) AS value, COUNT(*) AS rows FROM shops WHERE CAST(user_id AS VARCHAR) IS NOT NULL GROUP BY 3 HAVING COUNT(*) > 1
UNION ALL
SELECT 'shops' AS table_name, 'tax_number' AS column_name, lower(rtrim(tax_number)) AS value, COUNT(*) AS rows FROM shops WHERE lower(rtrim(tax_number)) IS NOT NULL GROUP BY 3 HAVING COUNT(*) > 1
UNION ALL
SELECT 'shoppers' AS table_name, 'user_id' AS column_name, CAST(user_id AS VARCHAR) AS value, COUNT(*) AS rows FROM shoppers WHERE CAST(user_id AS VARCHAR) IS NOT NULL GROUP BY 3 HAVING COUNT(*) > 1
UNION ALL
SELECT 'listings' AS table_name, 'product_id' AS column_name, CAST(product_id AS VARCHAR) AS value, COUNT(*) AS rows FROM listings WHERE CAST(product_id AS VARCHAR) IS NOT NULL GROUP BY 3 HAVING COUNT(*) > 1
UNION ALL
SELECT 'photos' AS table_name, 'image_id' AS column_name, CAST(image_id AS VARCHAR) AS value, COUNT(*) AS rows FROM photos WHERE CAST(image_id AS VARCHAR) IS NOT NULL GROUP BY 3 HAVING COUNT(*) > 1
UNION ALL
SELECT 'order_lines' AS table_name, 'order_id' AS column_name, CAST(order_id AS VARCHAR) AS value, COUNT(*) AS rows FROM order_lines WHERE CAST(order_id AS VARCHAR) IS NOT NULL GROUP BY 3 HAVING COUNT(*) > 1
UNION ALL
SELECT 'reviews' AS table_name, 'review_id' AS column_name, CAST(review_id AS VARCHAR) AS value, COUNT(*) AS rows FROM reviews WHERE CAST(review_id AS VARCHAR) IS NOT NULL GROUP BY 3 HAVING COUNT(*) > 1
UNION ALL
SELECT 'favorites' AS table_name, 'user_id,product_id' AS column_name, CAST(user_id AS VARCHAR) || ',' || CAST(product_id AS VARCHAR) AS value, COUNT(*) AS rows FROM favorites WHERE CAST(user_id AS VARCHAR) || ',' || CAST(product_id AS VARCHAR) IS NOT NULL GROUP BY 3 HAVING COUNT(*) > 1
UNION ALL
SELECT 'complaints' AS table_name, 'report_id' AS column_name, CAST(report_id AS VARCHAR) AS value, COUNT(*) AS rows FROM complaints WHERE CAST(report_id AS VARCHAR) IS NOT NULL GROUP BY 3 HAVING COUNT(*) > 1
UNION ALL
SELECT 'saved_reports' AS table_name, 'system_report_id' AS column_name, CAST(system_report_id AS VARCHAR) AS value, COUNT(*) AS rows FROM saved_reports WHERE CAST(system_report_id AS VARCHAR) IS NOT NULL GROUP BY 3 HAVING COUNT(*) > 1
