WITH units AS (
  SELECT l.product_id, l.product_name, lower(rtrim(l.product_type)) AS cat, l.product_type,
         SUM(o.order_amount) AS total_sales
  FROM order_lines o JOIN listings l USING (product_id)
  WHERE o.order_status IN ('FINALIZED', 'RETURN_REJECTED')
    AND l.product_price BETWEEN 0 AND 999999 AND l.product_type IS NOT NULL
  GROUP BY l.product_id, l.product_name, l.product_type
), best AS (
  SELECT cat, MAX(total_sales) AS top, MIN(product_type) AS label FROM units GROUP BY cat
)
SELECT b.label AS product_type, u.product_id, u.product_name, CAST(u.total_sales AS BIGINT) AS total_sales
FROM units u JOIN best b ON u.cat = b.cat AND u.total_sales = b.top
ORDER BY total_sales DESC, product_id
LIMIT 5
