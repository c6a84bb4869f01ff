WITH cats AS (
  SELECT MIN(l.product_type) AS product_type, CAST(SUM(o.order_amount * l.product_price) AS DECIMAL(31,2)) AS total_revenue
  FROM order_lines o JOIN listings l USING (product_id)
  WHERE o.order_status IN ('FINALIZED', 'RETURN_REJECTED') AND l.product_price BETWEEN 0 AND 999999
  GROUP BY lower(rtrim(l.product_type))
  ORDER BY total_revenue DESC, product_type NULLS FIRST LIMIT 10)
SELECT (SELECT MAX(system_report_id) + 1 FROM saved_reports) AS system_report_id,
       CAST(1 AS BIGINT) AS admin_id, 'popular_categories' AS report_name,
       TIMESTAMP '2025-01-01 00:00:00' AS report_date,
       'Report Type: popular_categories' || chr(10) AS report_details,
       to_json(list({'product_type': product_type, 'total_revenue': CAST(total_revenue AS VARCHAR)}
                    ORDER BY total_revenue DESC, product_type NULLS FIRST)) AS report_file
FROM cats
