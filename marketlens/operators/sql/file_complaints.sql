SELECT report_id, CASE WHEN reported_user_id IS NOT NULL THEN 'user'
                       WHEN reported_product_id IS NOT NULL THEN 'product' ELSE 'general' END AS kind
FROM complaints
