WITH live AS (SELECT * FROM listings WHERE is_deleted = false),
v AS (SELECT 'type' AS facet, product_type AS value FROM live
      UNION ALL SELECT 'gender', product_gender FROM live
      UNION ALL SELECT 'brand', product_brand FROM live
      UNION ALL SELECT 'size', product_size FROM live)
SELECT facet, MIN(value) AS value FROM v GROUP BY facet, lower(rtrim(value))
