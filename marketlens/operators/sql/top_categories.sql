SELECT MIN(l.product_type) AS product_type,
       CAST(SUM(o.order_amount * l.product_price) AS DECIMAL(31,2)) AS total_revenue
FROM order_lines o JOIN listings l USING (product_id)
WHERE o.order_status IN ('FINALIZED', 'RETURN_REJECTED')
  AND l.product_price BETWEEN 0 AND 999999
GROUP BY lower(rtrim(l.product_type))
ORDER BY total_revenue DESC, product_type NULLS FIRST
LIMIT 10
