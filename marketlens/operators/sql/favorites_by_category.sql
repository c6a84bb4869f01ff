SELECT l.product_type, l.product_id, l.product_name, COUNT(*) AS favorites_count
FROM favorites f JOIN listings l USING (product_id)
WHERE l.product_price BETWEEN 0 AND 999999
GROUP BY l.product_type, l.product_id, l.product_name
ORDER BY l.product_type IS NOT NULL, lower(rtrim(l.product_type)), favorites_count DESC, l.product_id
LIMIT 5
