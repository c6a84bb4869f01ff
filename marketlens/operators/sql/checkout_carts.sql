WITH cart AS (
  SELECT o.order_id, o.buyer_id, o.order_amount, o.payment_method, l.product_stock,
         o.order_amount * l.product_price AS cost,
         CASE WHEN o.payment_method = 'BALANCE' THEN o.order_amount * l.product_price ELSE 0 END AS wallet_cost
  FROM order_lines o JOIN listings l USING (product_id) WHERE o.order_status = 'SELECTED'),
run AS (
  SELECT c.*, SUM(wallet_cost) OVER (PARTITION BY buyer_id ORDER BY order_id
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS spent,
         a.balance
  FROM cart c LEFT JOIN accounts a ON a.user_id = c.buyer_id),
judged AS (
  SELECT *, CASE WHEN order_amount > product_stock THEN 'stock'
                 WHEN payment_method = 'BALANCE' AND spent > coalesce(balance, 0) THEN 'balance' END AS reason
  FROM run),
firsts AS (
  SELECT buyer_id, arg_min(order_id, order_id) AS failed_order_id, arg_min(reason, order_id) AS reason
  FROM judged WHERE reason IS NOT NULL GROUP BY buyer_id),
per AS (
  SELECT buyer_id, COUNT(*) AS lines, SUM(wallet_cost) AS total, MAX(balance) AS balance
  FROM judged GROUP BY buyer_id)
SELECT p.buyer_id, f.buyer_id IS NULL AS accepted, f.reason, f.failed_order_id, p.lines,
       CAST(CASE WHEN f.buyer_id IS NULL THEN p.total ELSE 0 END AS DECIMAL(31,2)) AS charged,
       CAST(p.balance - CASE WHEN f.buyer_id IS NULL THEN p.total ELSE 0 END AS DECIMAL(10,2)) AS new_balance
FROM per p LEFT JOIN firsts f USING (buyer_id)
