WITH owned AS (SELECT product_id, seller_id FROM listings),
about AS (
  SELECT c.report_id, w.product_id, w.seller_id, BOOL_OR(c.report_reason = 'spam') OVER (PARTITION BY w.product_id) AS spam
  FROM complaints c JOIN owned w ON w.product_id = c.reported_product_id
),
lost AS (SELECT seller_id AS user_id, COUNT(DISTINCT product_id) AS n FROM about WHERE spam GROUP BY 1),
product_warned AS (SELECT seller_id AS user_id, COUNT(*) AS n FROM about WHERE spam IS NOT TRUE GROUP BY 1),
user_warned AS (
  SELECT reported_user_id AS user_id, COUNT(*) AS n FROM complaints
  WHERE reported_user_id IN (SELECT user_id FROM accounts) AND report_id NOT IN (SELECT report_id FROM about) GROUP BY 1
),
saved AS (
  SELECT TRY_CAST(TRIM(report_file ->> '$.user_id') AS BIGINT) AS user_id, COUNT(*) AS n
  FROM (SELECT * FROM saved_reports WHERE report_name = 'Warning Report' AND json_valid(report_file))
  WHERE regexp_full_match(TRIM(report_file ->> '$.user_id'), '-?[0-9]+') GROUP BY 1
),
people AS (SELECT user_id FROM lost UNION SELECT user_id FROM product_warned UNION SELECT user_id FROM user_warned)
SELECT p.user_id, COALESCE(lost.n, 0) AS listings_deleted, COALESCE(product_warned.n, 0) AS product_warnings,
       COALESCE(user_warned.n, 0) AS user_warnings,
       COALESCE(product_warned.n, 0) + COALESCE(user_warned.n, 0) + COALESCE(saved.n, 0) AS total_warnings,
       COALESCE(a.is_blocked, false) OR (user_warned.n IS NOT NULL
         AND COALESCE(product_warned.n, 0) + user_warned.n + COALESCE(saved.n, 0) >= 3) AS blocked,
       user_warned.n IS NOT NULL AND p.user_id IN (SELECT user_id FROM shops) AS unverified
FROM people p LEFT JOIN lost USING (user_id) LEFT JOIN product_warned USING (user_id) LEFT JOIN user_warned USING (user_id)
LEFT JOIN saved USING (user_id) LEFT JOIN accounts a USING (user_id)
