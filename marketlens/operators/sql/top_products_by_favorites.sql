SELECT l.product_id, l.product_name, COUNT(*) AS favorites_count
FROM favorites f JOIN listings l USING (product_id)
WHERE l.product_price BETWEEN 0 AND 999999
GROUP BY l.product_id, l.product_name
ORDER BY favorites_count DESC, product_id
LIMIT 5
