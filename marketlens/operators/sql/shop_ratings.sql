WITH st AS (SELECT l.seller_id, SUM(r.star_count) AS s, COUNT(r.star_count) AS n, COUNT(*) AS c
            FROM reviews r JOIN listings l USING (product_id) GROUP BY l.seller_id)
SELECT sh.user_id AS seller_id, sh.business_name, sh.is_verified, CAST(CASE WHEN coalesce(n, 0) = 0 THEN 0 ELSE sign(s) * ((20 * abs(s) + n) // (2 * n)) / 10 END AS DECIMAL(3,1)) AS average_rating,
       CAST(coalesce(st.c, 0) AS BIGINT) AS total_reviews
FROM shops sh LEFT JOIN st ON st.seller_id = sh.user_id
