WITH st AS (SELECT product_id, SUM(star_count) AS s, COUNT(star_count) AS n, COUNT(*) AS c
            FROM reviews GROUP BY product_id),
fi AS (SELECT product_id, MIN(image_id) AS first_image_id FROM photos GROUP BY product_id)
SELECT l.product_id, l.product_name, l.product_price, l.product_stock, l.product_type,
       fi.first_image_id, sh.business_name, CAST(CASE WHEN coalesce(n, 0) = 0 THEN 0 ELSE sign(s) * ((20 * abs(s) + n) // (2 * n)) / 10 END AS DECIMAL(3,1)) AS average_rating,
       CAST(coalesce(st.c, 0) AS BIGINT) AS total_reviews
FROM listings l LEFT JOIN st USING (product_id) LEFT JOIN fi USING (product_id)
LEFT JOIN shops sh ON sh.user_id = l.seller_id
WHERE l.is_deleted = false
