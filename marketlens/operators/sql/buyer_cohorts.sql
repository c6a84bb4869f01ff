WITH bought AS (
  SELECT o.buyer_id, date_trunc('month', o.order_date) AS month, o.order_amount * l.product_price AS spent
  FROM order_lines o JOIN listings l USING (product_id)
  WHERE o.order_status IN ('FINALIZED', 'RETURN_REJECTED') AND o.order_date IS NOT NULL
),
firsts AS (SELECT buyer_id, MIN(month) AS cohort FROM bought GROUP BY buyer_id)
SELECT strftime(cohort, '%Y-%m') AS cohort, CAST(date_diff('month', cohort, month) AS INTEGER) AS months_since,
       (SELECT COUNT(*) FROM firsts f WHERE f.cohort = firsts.cohort) AS cohort_size,
       COUNT(DISTINCT buyer_id) AS buyers, CAST(SUM(spent) AS DECIMAL(31,2)) AS revenue
FROM bought JOIN firsts USING (buyer_id)
GROUP BY firsts.cohort, month
