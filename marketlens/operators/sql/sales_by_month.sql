SELECT strftime(order_date, '%Y-%m') AS month, CAST(SUM(order_amount) AS BIGINT) AS total_sales
FROM order_lines
WHERE order_status IN ('FINALIZED', 'RETURN_REJECTED') AND order_date IS NOT NULL
GROUP BY 1 ORDER BY 1
