WITH units AS (
  SELECT l.product_id, l.product_name, CAST(SUM(o.order_amount) AS BIGINT) AS total_sales
  FROM order_lines o JOIN listings l USING (product_id)
  WHERE o.order_status IN ('FINALIZED', 'RETURN_REJECTED')
  GROUP BY l.product_id, l.product_name
)
SELECT * FROM (SELECT 'highest' AS which, product_id, product_name, total_sales
               FROM units ORDER BY total_sales DESC, product_id LIMIT 1)
UNION ALL
SELECT * FROM (SELECT 'lowest' AS which, product_id, product_name, total_sales
               FROM units ORDER BY total_sales ASC, product_id LIMIT 1)
