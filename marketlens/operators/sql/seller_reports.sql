WITH owned AS (
  SELECT l.*, l.seller_id AS user_id FROM listings l WHERE l.seller_id IN (SELECT user_id FROM shops)
),
sold AS (
  SELECT w.user_id, w.product_id, w.product_name, w.product_type, w.product_price, o.order_date, o.order_amount,
         o.order_amount * w.product_price AS revenue
  FROM order_lines o JOIN owned w USING (product_id)
  WHERE o.order_status IN ('FINALIZED', 'RETURN_REJECTED')
),
products AS (
  SELECT user_id, product_id, product_name, SUM(order_amount) AS units FROM sold GROUP BY ALL
),
candidates AS (
  SELECT user_id, 'popular_categories' AS report_name, MIN(product_type) AS key, MIN(product_type) AS label, SUM(revenue) AS value,
         ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY SUM(revenue) DESC, MIN(product_type) NULLS FIRST) AS position
  FROM sold WHERE product_price BETWEEN 0 AND 999999 GROUP BY user_id, lower(rtrim(product_type))
  UNION ALL
  SELECT user_id, 'most_popular_products', CAST(product_id AS VARCHAR), product_name, units,
         ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY units DESC, product_id) FROM products
  UNION ALL
  SELECT user_id, 'popular_products_by_review', CAST(product_id AS VARCHAR), product_name, COUNT(*),
         ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY COUNT(*) DESC, product_id)
  FROM owned JOIN (SELECT product_id FROM reviews) USING (product_id)
  WHERE product_price BETWEEN 0 AND 999999 GROUP BY user_id, product_id, product_name
  UNION ALL
  SELECT user_id, 'popular_products_by_favorited', CAST(product_id AS VARCHAR), product_name, COUNT(*),
         ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY COUNT(*) DESC, product_id)
  FROM owned JOIN (SELECT product_id FROM favorites) USING (product_id)
  WHERE product_price BETWEEN 0 AND 999999 GROUP BY user_id, product_id, product_name
  UNION ALL
  SELECT user_id, 'sales_over_time_by_revenue', CAST(order_date AS VARCHAR), NULL, SUM(revenue),
         ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY order_date NULLS FIRST) FROM sold GROUP BY user_id, order_date
  UNION ALL
  SELECT user_id, 'sales_over_time_by_amount', CAST(order_date AS VARCHAR), NULL, SUM(order_amount),
         ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY order_date NULLS FIRST) FROM sold GROUP BY user_id, order_date
),
extremes AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY units DESC, product_id) AS hi,
         ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY units, product_id) AS lo
  FROM products
)
SELECT user_id, report_name, CAST(position AS INTEGER) AS position, key, label, CAST(value AS DECIMAL(31,2)) AS value
FROM candidates WHERE position <= 10
UNION ALL
SELECT user_id, 'products_with_highest_lowest_orders', which, CAST(product_id AS VARCHAR), product_name, CAST(units AS DECIMAL(31,2))
FROM extremes CROSS JOIN (VALUES (1), (2)) AS w(which)
WHERE (which = 1 AND hi = 1) OR (which = 2 AND lo = 1)
