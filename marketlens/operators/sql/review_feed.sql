SELECT r.product_id,
       CAST(row_number() OVER (PARTITION BY r.product_id ORDER BY r.post_date DESC, r.review_id) AS INTEGER) AS position,
       r.review_id, a.username, r.star_count, r.review_content, r.post_date
FROM reviews r JOIN accounts a USING (user_id)
