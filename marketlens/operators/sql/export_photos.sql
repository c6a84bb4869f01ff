SELECT product_id, list(lower(hex(image_data)) ORDER BY image_id) AS images
FROM photos GROUP BY product_id
