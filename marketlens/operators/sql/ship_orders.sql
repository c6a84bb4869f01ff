WITH RECURSIVE req AS (
  SELECT o.order_id, o.product_id, o.order_amount, l.product_stock,
         row_number() OVER (PARTITION BY o.product_id ORDER BY o.order_id) AS rn
  FROM order_lines o JOIN listings l USING (product_id) WHERE o.order_status = 'ORDERED'),
walk AS (
  SELECT order_id, product_id, rn, order_amount BETWEEN 1 AND product_stock AS shipped,
         CASE WHEN order_amount BETWEEN 1 AND product_stock THEN product_stock - order_amount
              ELSE product_stock END AS stock_after
  FROM req WHERE rn = 1
  UNION ALL
  SELECT r.order_id, r.product_id, r.rn, r.order_amount BETWEEN 1 AND w.stock_after,
         CASE WHEN r.order_amount BETWEEN 1 AND w.stock_after THEN w.stock_after - r.order_amount
              ELSE w.stock_after END
  FROM walk w JOIN req r ON r.product_id = w.product_id AND r.rn = w.rn + 1)
SELECT order_id, product_id, shipped, CAST(stock_after AS INTEGER) AS stock_after FROM walk
UNION ALL
SELECT order_id, product_id, false, NULL FROM order_lines o
WHERE order_status = 'ORDERED' AND NOT EXISTS (SELECT 1 FROM listings l WHERE l.product_id = o.product_id)
