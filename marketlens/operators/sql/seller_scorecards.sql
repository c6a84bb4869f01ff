WITH owned AS (SELECT product_id, seller_id, product_price FROM listings),
lines AS (
  SELECT w.seller_id,
         SUM(CASE WHEN o.order_status IN ('FINALIZED', 'RETURN_REJECTED') THEN o.order_amount END) AS units,
         SUM(CASE WHEN o.order_status IN ('FINALIZED', 'RETURN_REJECTED') THEN o.order_amount * w.product_price END) AS revenue,
         COUNT(*) FILTER (o.order_status IN ('RETURNED', 'RETURN_FINALIZED', 'RETURN_REJECTED')) AS returned_lines,
         COUNT(*) FILTER (o.order_status = 'REJECTED') AS rejected_lines
  FROM order_lines o JOIN owned w USING (product_id) GROUP BY w.seller_id
),
stars AS (
  SELECT w.seller_id, SUM(r.star_count) AS s, COUNT(r.star_count) AS n, COUNT(*) AS total
  FROM reviews r JOIN owned w USING (product_id) GROUP BY w.seller_id
),
warned AS (
  SELECT TRY_CAST(TRIM(report_file ->> '$.user_id') AS BIGINT) AS user_id, COUNT(*) AS warnings
  FROM (SELECT * FROM saved_reports WHERE report_name = 'Warning Report' AND json_valid(report_file))
  WHERE regexp_full_match(TRIM(report_file ->> '$.user_id'), '-?[0-9]+')
  GROUP BY 1
)
SELECT s.user_id AS seller_id,
       (SELECT COUNT(*) FROM listings l WHERE l.seller_id = s.user_id AND l.is_deleted = false) AS live_listings,
       CAST(COALESCE(lines.units, 0) AS BIGINT) AS units,
       CAST(COALESCE(lines.revenue, 0) AS DECIMAL(31,2)) AS revenue,
       COALESCE(lines.returned_lines, 0) AS returned_lines,
       COALESCE(lines.rejected_lines, 0) AS rejected_lines,
       CAST(CASE WHEN COALESCE(stars.n, 0) = 0 THEN 0
                 ELSE SIGN(stars.s) * ((ABS(stars.s) * 20 + stars.n) // (stars.n * 2)) / 10.0 END AS DECIMAL(3,1)) AS average_rating,
       COALESCE(stars.total, 0) AS total_reviews,
       (SELECT COUNT(*) FROM complaints c LEFT JOIN owned w ON w.product_id = c.reported_product_id
        WHERE c.reported_user_id = s.user_id OR w.seller_id = s.user_id) AS complaints,
       COALESCE(warned.warnings, 0) AS warnings
FROM shops s
LEFT JOIN lines ON lines.seller_id = s.user_id
LEFT JOIN stars ON stars.seller_id = s.user_id
LEFT JOIN warned ON warned.user_id = s.user_id
