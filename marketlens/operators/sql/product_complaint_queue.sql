SELECT c.report_id, a.username AS reporting_username, c.reported_product_id AS product_id,
       l.product_name, c.report_reason, c.description, c.report_date
FROM complaints c JOIN accounts a ON a.user_id = c.reporting_user_id
JOIN listings l ON l.product_id = c.reported_product_id
WHERE c.reported_product_id IN (SELECT reported_product_id FROM complaints
  WHERE reported_product_id IS NOT NULL GROUP BY 1 HAVING COUNT(*) >= 2)
