SELECT product_id, image_id, position FROM (
  SELECT product_id, image_id,
         CAST(row_number() OVER (PARTITION BY product_id ORDER BY image_id) AS INTEGER) AS position
  FROM photos) WHERE position > 5
