WITH steps AS (
  SELECT product_id, LEAD(product_id) OVER (PARTITION BY buyer_id ORDER BY order_id) AS next_product_id
  FROM order_lines JOIN (SELECT product_id FROM listings) USING (product_id)
  WHERE order_status IN ('FINALIZED', 'RETURN_REJECTED')
),
counted AS (
  SELECT product_id, next_product_id, COUNT(*) AS steps FROM steps
  WHERE next_product_id <> product_id AND next_product_id IN (SELECT product_id FROM listings WHERE is_deleted = false)
  GROUP BY ALL
)
SELECT product_id, CAST(ROW_NUMBER() OVER (PARTITION BY product_id ORDER BY steps DESC, next_product_id) AS INTEGER) AS position,
       next_product_id, steps
FROM counted QUALIFY position <= 5
