SELECT strftime(order_date, '%Y-%m-%d') AS day, CAST(SUM(order_amount) AS BIGINT) AS total_sales
FROM order_lines
WHERE order_status IN ('FINALIZED', 'RETURN_REJECTED')
  AND order_date >= DATE '2024-11-01' AND order_date < DATE '2024-12-01'
GROUP BY 1 ORDER BY 1
