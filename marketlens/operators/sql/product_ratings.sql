WITH st AS (SELECT product_id, SUM(star_count) AS s, COUNT(star_count) AS n, COUNT(*) AS c
            FROM reviews GROUP BY product_id),
r AS (SELECT l.product_id, CAST(CASE WHEN coalesce(n, 0) = 0 THEN 0 ELSE sign(s) * ((20 * abs(s) + n) // (2 * n)) / 10 END AS DECIMAL(3,1)) AS average_rating, CAST(coalesce(st.c, 0) AS BIGINT) AS total_reviews
      FROM listings l LEFT JOIN st USING (product_id))
SELECT product_id, average_rating, total_reviews, CAST(round_even(average_rating, 0) AS INTEGER) AS stars FROM r
