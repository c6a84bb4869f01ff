SELECT MIN(business_name) AS business_name FROM shops s
WHERE EXISTS (SELECT 1 FROM listings l WHERE l.seller_id = s.user_id AND l.is_deleted = false)
GROUP BY lower(rtrim(business_name))
