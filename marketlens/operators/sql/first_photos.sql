SELECT product_id, arg_min(image_id, image_id) AS image_id,
       CAST(arg_min(octet_length(image_data), image_id) AS INTEGER) AS image_size
FROM photos GROUP BY product_id
