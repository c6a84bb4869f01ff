WITH m AS (SELECT * FROM listings WHERE is_deleted = false),
page AS (SELECT * FROM m ORDER BY lower(rtrim(product_name)), product_id LIMIT 9),
st AS (SELECT product_id, SUM(star_count) AS s, COUNT(star_count) AS n, COUNT(*) AS c
       FROM reviews GROUP BY product_id),
fi AS (SELECT product_id, MIN(image_id) AS first_image_id FROM photos GROUP BY product_id),
tot AS (SELECT COUNT(*) AS total_products FROM m)
SELECT page.product_id, page.product_name, page.product_price, sh.business_name, fi.first_image_id,
       CAST(CASE WHEN coalesce(n, 0) = 0 THEN 0 ELSE sign(s) * ((20 * abs(s) + n) // (2 * n)) / 10 END AS DECIMAL(3,1)) AS average_rating, CAST(coalesce(st.c, 0) AS BIGINT) AS total_reviews,
       tot.total_products, CAST((tot.total_products + 8) // 9 AS BIGINT) AS total_pages
FROM page LEFT JOIN st USING (product_id) LEFT JOIN fi USING (product_id)
LEFT JOIN shops sh ON sh.user_id = page.seller_id, tot
